SELECT hk_supplier, s_suppkey AS supp_key, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_supplier
WHERE hk_supplier IS NOT NULL
GROUP BY ALL
