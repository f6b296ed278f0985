SELECT hlk_part_supplier, hk_part, hk_supplier, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_offer
WHERE hlk_part_supplier IS NOT NULL
GROUP BY ALL
