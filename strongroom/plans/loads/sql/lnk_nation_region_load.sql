SELECT hlk_nation_region, hk_nation, hk_region, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_nation
WHERE hlk_nation_region IS NOT NULL
GROUP BY ALL
