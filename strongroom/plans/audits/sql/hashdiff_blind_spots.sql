WITH fingerprinted AS (
    SELECT source_table, key_text, extract_ts, hashdiff,
        [payload ->> name for name in json_keys(payload) if NOT regexp_matches(name, '(key|acctbal|status)$')] AS stable
    FROM landed_seen
    NATURAL JOIN (
        SELECT DISTINCT source_table, row_id, hashdiff FROM offered
        WHERE hashdiff IS NOT NULL AND NOT regexp_matches(table_name, '(balance|status)$')
    )
)
SELECT source_table, key_text AS natural_key, extract_ts,
    if([concat(field) for field in stable] = [concat(field) for field in earlier], 'null_or_empty', 'separator')
        AS cause
FROM (
    SELECT *, lag(stable) OVER timeline AS earlier, lag(hashdiff) OVER timeline AS earlier_hashdiff
    FROM fingerprinted WINDOW timeline AS (PARTITION BY source_table, key_text ORDER BY extract_ts)
)
WHERE hashdiff = earlier_hashdiff AND stable IS DISTINCT FROM earlier
