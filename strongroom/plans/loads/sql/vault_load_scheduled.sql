WITH appended AS (
    SELECT run_id, table_name, hash_key
    FROM cut_vault JOIN load_runs USING (run_id)
    WHERE purpose = 'schedule'
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff, 1, '') OVER (PARTITION BY table_name, hash_key
        ORDER BY load_ts, run_id)
)
SELECT run_id, table_name, count(hash_key) AS rows_added,
    (sum(count(hash_key)) OVER (PARTITION BY table_name ORDER BY load_ts, run_id))::BIGINT AS rows_total
FROM (SELECT run_id, load_ts, unnest((SELECT list(table_name) FROM vault_tables)) AS table_name FROM load_runs)
LEFT JOIN appended USING (run_id, table_name)
GROUP BY run_id, load_ts, table_name
