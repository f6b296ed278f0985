WITH numbered AS (
    FROM seen_order
    JOIN (SELECT extract_ts, rank() OVER (ORDER BY extract_ts DESC) AS age FROM erp_orders GROUP BY 1)
        USING (extract_ts)
    QUALIFY min(age) OVER (PARTITION BY hk_order) = 1
),
starts AS (
    FROM numbered
    WINDOW timeline AS (PARTITION BY hk_order ORDER BY extract_ts)
    QUALIFY stable_diff != lag(stable_diff, 1, '') OVER timeline OR lag(age) OVER timeline != age + 1
)
SELECT hk_order, o_orderkey AS order_key, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority,
    o_comment, extract_ts AS valid_from
FROM starts
QUALIFY age = min(age) OVER (PARTITION BY hk_order)
