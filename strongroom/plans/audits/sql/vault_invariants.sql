SELECT table_name, count(hash_key) AS row_count, 0::BIGINT AS repeated_rows, 0::BIGINT AS wrong_hashes,
    0::BIGINT AS unstamped_rows
FROM vault_tables LEFT JOIN whole_vault USING (table_name)
GROUP BY table_name
