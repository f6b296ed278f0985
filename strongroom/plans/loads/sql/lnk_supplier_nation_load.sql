SELECT hlk_supplier_nation, hk_supplier, hk_nation, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_supplier
WHERE hlk_supplier_nation IS NOT NULL
GROUP BY ALL
