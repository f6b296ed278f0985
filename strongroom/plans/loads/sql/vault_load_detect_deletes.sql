WITH sighted AS (
    SELECT source_table, table_name, hash_key, extract_ts, arg_max(hashdiff, row_id) AS state
    FROM offered WHERE hashdiff IS NOT NULL GROUP BY ALL
),
-- Every key in every extract of its table, with a null state where it is absent.
presence AS (
    SELECT *, lag(state) OVER (PARTITION BY table_name, hash_key ORDER BY extract_ts) AS earlier
    FROM (SELECT DISTINCT source_table, table_name, hash_key FROM sighted) NATURAL JOIN extracts
        NATURAL LEFT JOIN sighted
)
SELECT table_name, hash_key, extract_ts AS load_dts, coalesce(state, earlier) AS hashdiff, state IS NULL AS is_deleted
FROM presence WHERE state IS DISTINCT FROM earlier
UNION ALL SELECT table_name, hash_key, load_dts, NULL, NULL FROM whole_vault WHERE hashdiff IS NULL
