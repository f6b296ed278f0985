SELECT hlk_order_customer, hk_order, hk_customer, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_order
WHERE hlk_order_customer IS NOT NULL
GROUP BY ALL
