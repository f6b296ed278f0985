SELECT hk_nation, n_nationkey AS nation_key, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_nation
WHERE hk_nation IS NOT NULL
GROUP BY ALL
