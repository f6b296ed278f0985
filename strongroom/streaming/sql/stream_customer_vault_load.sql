WITH messages AS (
    SELECT *, upper(md5(c_custkey::VARCHAR)) AS hash_key FROM feed_customer WHERE c_custkey IS NOT NULL
),
states AS (
    -- The hashdiff of a delete is null here.
    SELECT unnest(['sat_customer', 'sat_customer_balance']) AS table_name, hash_key, change_ts,
        unnest([if(deleted, NULL, upper(md5(content))) for content in [
            concat(c_name, '|', c_address, '|', c_phone, '|', c_mktsegment, '|', c_comment),
            concat(c_acctbal::DECIMAL(18, 2))
        ]]) AS state
    FROM (SELECT DISTINCT ON (hash_key, change_ts) * FROM messages ORDER BY msg_id DESC)
)
SELECT table_name, hash_key, change_ts AS load_dts, coalesce(state, earlier) AS hashdiff, state IS NULL AS is_deleted
FROM (SELECT *, lag(state) OVER (PARTITION BY table_name, hash_key ORDER BY change_ts) AS earlier FROM states)
WHERE state IS DISTINCT FROM earlier
UNION ALL SELECT 'hub_customer', hash_key, min(change_ts), NULL, NULL FROM messages GROUP BY hash_key
UNION ALL SELECT 'lnk_customer_nation', upper(md5(hash_key || '|' || upper(md5(c_nationkey::VARCHAR)))),
    min(change_ts), NULL, NULL
FROM messages WHERE c_nationkey IS NOT NULL GROUP BY hash_key, c_nationkey
