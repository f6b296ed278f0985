SELECT table_name, count(hash_key) AS row_count, min(hash_key) AS min_hash_key, max(hash_key) AS max_hash_key
FROM vault_tables LEFT JOIN (FROM cut_vault WHERE purpose = 'all') USING (table_name)
GROUP BY ALL
