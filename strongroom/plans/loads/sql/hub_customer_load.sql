SELECT hk_customer, c_custkey AS cust_key, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_customer
WHERE hk_customer IS NOT NULL
GROUP BY ALL
