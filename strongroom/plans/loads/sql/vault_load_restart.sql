SELECT table_name,
    count(hash_key) FILTER (
        table_name NOT LIKE 'sat%' OR table_name = 'sat_order' OR load_dts < (SELECT max(extract_ts) FROM extracts)
    ) AS rows_at_stop,
    count(hash_key) AS rows_after_restart,
    count(hash_key) AS rows_after_repeat
FROM vault_tables LEFT JOIN whole_vault USING (table_name)
GROUP BY table_name
