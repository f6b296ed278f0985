SELECT table_name, load_dts, count(*) AS row_count, min(hash_key) AS min_hash_key, max(hash_key) AS max_hash_key
FROM whole_vault
GROUP BY ALL
