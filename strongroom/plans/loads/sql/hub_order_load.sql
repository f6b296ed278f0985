SELECT hk_order, o_orderkey AS order_key, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_order
WHERE hk_order IS NOT NULL
GROUP BY ALL
