SELECT DISTINCT source_table, key_text AS natural_key
FROM (FROM landed QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY source_table))
ANTI JOIN (FROM cut_rows WHERE purpose = 'all') USING (source_table, row_id)
WHERE key_text IS NOT NULL
