WITH compared AS (
    SELECT *, list_filter(json_keys(payload), lambda name: (payload ->> name) IS DISTINCT FROM (earlier ->> name))
        AS changed
    FROM (SELECT *, lag(payload) OVER (PARTITION BY source_table, key_text ORDER BY extract_ts) AS earlier
        FROM landed_seen)
    WHERE earlier IS NOT NULL
)
SELECT source_table, column_name, count(changed) AS comparisons,
    count(*) FILTER (list_contains(changed, column_name)) AS changes,
    count(*) FILTER (changed = [column_name]) AS sole_changes,
    count(DISTINCT key_text) FILTER (list_contains(changed, column_name)) AS keys_changed,
    changes / nullif(comparisons, 0) AS change_rate
FROM (
    SELECT table_name AS source_table, column_name FROM information_schema.columns
    WHERE starts_with(table_name, 'erp_') AND column_name NOT IN (
        'row_id', 'extract_ts', 'r_regionkey', 'n_nationkey', 'c_custkey', 's_suppkey', 'p_partkey', 'ps_partkey',
        'ps_suppkey', 'o_orderkey', 'l_orderkey', 'l_partkey', 'l_suppkey', 'l_linenumber'
    )
)
LEFT JOIN compared USING (source_table)
GROUP BY source_table, column_name
