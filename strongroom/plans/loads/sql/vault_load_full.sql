SELECT table_name, hash_key, extract_ts AS load_dts, arg_max(hashdiff, row_id) AS hashdiff
FROM offered
SEMI JOIN (SELECT source_table, max(extract_ts) AS extract_ts FROM extracts GROUP BY ALL)
    USING (source_table, extract_ts)
GROUP BY ALL
