SELECT hk_region, r_regionkey AS region_key, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_region
WHERE hk_region IS NOT NULL
GROUP BY ALL
