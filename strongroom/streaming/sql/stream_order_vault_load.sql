WITH messages AS (
    SELECT *, upper(md5(o_orderkey::VARCHAR)) AS hash_key FROM feed_orders WHERE o_orderkey IS NOT NULL
),
states AS (
    -- The hashdiff of a delete is null here.
    SELECT unnest(['sat_order', 'sat_order_status']) AS table_name, hash_key, change_ts,
        unnest([if(deleted, NULL, upper(md5(content))) for content in [
            concat(o_totalprice::DECIMAL(18, 2), '|', o_orderdate, '|', o_orderpriority, '|', o_clerk, '|',
                o_shippriority, '|', o_comment),
            concat(o_orderstatus)
        ]]) AS state
    FROM (SELECT DISTINCT ON (hash_key, change_ts) * FROM messages ORDER BY msg_id DESC)
)
SELECT table_name, hash_key, change_ts AS load_dts, coalesce(state, earlier) AS hashdiff, state IS NULL AS is_deleted
FROM (SELECT *, lag(state) OVER (PARTITION BY table_name, hash_key ORDER BY change_ts) AS earlier FROM states)
WHERE state IS DISTINCT FROM earlier
UNION ALL SELECT 'hub_order', hash_key, min(change_ts), NULL, NULL FROM messages GROUP BY hash_key
UNION ALL SELECT 'lnk_order_customer', upper(md5(hash_key || '|' || upper(md5(o_custkey::VARCHAR)))), min(change_ts),
    NULL, NULL
FROM messages WHERE o_custkey IS NOT NULL GROUP BY hash_key, o_custkey
