SELECT hk_part, p_partkey AS part_key, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_part
WHERE hk_part IS NOT NULL
GROUP BY ALL
