SELECT hlk_customer_nation, hk_customer, hk_nation, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_customer
WHERE hlk_customer_nation IS NOT NULL
GROUP BY ALL
