WITH deciding AS (
    SELECT DISTINCT ON (o_orderkey, change_ts) * FROM feed_orders WHERE o_orderkey IS NOT NULL ORDER BY msg_id DESC
),
spells AS (
    FROM deciding
    WHERE deleted IS NOT TRUE
    QUALIFY [o_orderstatus] IS DISTINCT FROM lag([o_orderstatus]) OVER (PARTITION BY o_orderkey ORDER BY change_ts)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT o_orderkey) AS orders_cnt,
    sum(micros)::DOUBLE / count(*) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM (
    SELECT o_orderkey, o_orderstatus AS from_status, lead(o_orderstatus) OVER timeline AS to_status,
        epoch_us(lead(change_ts) OVER timeline) - epoch_us(change_ts) AS micros
    FROM spells WINDOW timeline AS (PARTITION BY o_orderkey ORDER BY change_ts)
)
WHERE micros IS NOT NULL
GROUP BY ALL
