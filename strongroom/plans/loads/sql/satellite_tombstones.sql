WITH presence AS (
    SELECT hk_order, extract_ts, stable_diff,
        lag(stable_diff) OVER (PARTITION BY hk_order ORDER BY extract_ts) AS earlier
    FROM (
        SELECT hk_order, unnest((SELECT list(DISTINCT extract_ts) FROM erp_orders)) AS extract_ts FROM last_order
    )
    LEFT JOIN seen_order USING (hk_order, extract_ts)
),
events AS (
    SELECT hk_order, extract_ts, stable_diff IS NULL AS is_deleted FROM presence WHERE stable_diff IS DISTINCT
        FROM earlier
)
SELECT events.hk_order, events.extract_ts AS valid_from, stable_diff AS hashdiff,
    o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, is_deleted
FROM events
ASOF JOIN (FROM seen_order SEMI JOIN events USING (hk_order, extract_ts)) live
    ON events.hk_order = live.hk_order AND events.extract_ts >= live.extract_ts
