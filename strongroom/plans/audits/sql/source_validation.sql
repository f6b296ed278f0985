SELECT source_table, extract_ts, count(*) AS rows_read,
    count(*) FILTER (fate = 'repeated') AS repeated_rows, count(*) FILTER (fate = 'keyless') AS null_key_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows, count(*) FILTER (fate = 'accepted') AS accepted_rows,
    count(*) FILTER (
        fate = 'accepted'
        AND list_contains(json_type(payload, ['$.n_regionkey', '$.c_nationkey', '$.s_nationkey', '$.o_custkey']),
            'NULL')
    ) AS null_reference_rows
FROM (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY source_table, row_id) > 1 THEN 'repeated'
        WHEN key_text IS NULL THEN 'keyless'
        WHEN row_id < max(row_id) OVER (PARTITION BY source_table, extract_ts, key_text) THEN 'superseded'
        ELSE 'accepted'
    END AS fate
    FROM landed
)
GROUP BY source_table, extract_ts
