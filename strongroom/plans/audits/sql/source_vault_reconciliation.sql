WITH fields AS (
    -- One row per attribute of each sighting, and whether that sighting starts a version of its satellite.
    SELECT source_table, key_text, extract_ts, name, payload ->> name AS content,
        if(regexp_matches(name, '(acctbal|price|supplycost)$'), content, NULL)::DECIMAL(18, 2) AS amount,
        load_dts IS NOT NULL AS is_stored
    FROM (SELECT *, unnest(json_keys(payload)) AS name FROM landed_seen)
    NATURAL JOIN (SELECT DISTINCT * FROM offered WHERE hashdiff IS NOT NULL) satellite
    LEFT JOIN whole_vault stored
        ON stored.table_name = satellite.table_name AND stored.hash_key = satellite.hash_key AND load_dts = extract_ts
    WHERE name NOT LIKE '%key'
        AND regexp_matches(name, '(acctbal|status)$') = regexp_matches(satellite.table_name, '(balance|status)$')
),
rebuilt AS (
    SELECT DISTINCT ON (extracts.source_table, extracts.extract_ts, key_text, name)
        extracts.source_table, extracts.extract_ts, key_text, name, content, amount
    FROM extracts JOIN fields ON fields.source_table = extracts.source_table
        AND fields.extract_ts <= extracts.extract_ts
    WHERE is_stored
    ORDER BY fields.extract_ts DESC
)
SELECT source_table, extract_ts,
    count(DISTINCT fields.key_text) AS source_keys, count(DISTINCT rebuilt.key_text) AS vault_keys,
    vault_keys - source_keys AS stale_keys,
    count(DISTINCT fields.key_text) FILTER (fields.content IS DISTINCT FROM rebuilt.content) AS differing_keys,
    sum(fields.amount)::DOUBLE AS source_amount, sum(rebuilt.amount)::DOUBLE AS vault_amount
FROM extracts
LEFT JOIN rebuilt USING (source_table, extract_ts)
LEFT JOIN fields USING (source_table, extract_ts, key_text, name)
GROUP BY source_table, extract_ts
