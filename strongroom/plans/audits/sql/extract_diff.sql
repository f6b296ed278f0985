WITH earlier AS (
    SELECT source_table, next_ts AS extract_ts, key_text, payload
    FROM landed_seen
    NATURAL JOIN (SELECT *, lead(extract_ts) OVER (PARTITION BY source_table ORDER BY extract_ts) AS next_ts
        FROM extracts)
),
paired AS (
    SELECT source_table, extract_ts, landed_seen.payload::VARCHAR AS now_held, earlier.payload::VARCHAR AS once_held
    FROM landed_seen FULL JOIN earlier USING (source_table, extract_ts, key_text)
)
SELECT source_table, extract_ts,
    count(now_held) FILTER (once_held IS NULL) AS added_keys,
        count(once_held) FILTER (now_held IS NULL) AS removed_keys,
    count(*) FILTER (now_held != once_held) AS changed_keys, count(*) FILTER (now_held = once_held) AS unchanged_keys
FROM extracts LEFT JOIN paired USING (source_table, extract_ts)
GROUP BY source_table, extract_ts
