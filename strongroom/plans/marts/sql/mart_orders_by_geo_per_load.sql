SELECT as_of_ts, r_name AS region, n_name AS customer_country, count(*) AS orders_cnt,
    count(DISTINCT c_custkey) AS customers_cnt, round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
FROM (
    SELECT o_orderkey AS order_key, unnest((SELECT list(DISTINCT extract_ts) FROM erp_orders)) AS as_of_ts
        FROM last_order
)
ASOF JOIN seen_order o ON order_key = o_orderkey AND as_of_ts >= o.extract_ts
ASOF JOIN seen_customer c ON o_custkey = c_custkey AND as_of_ts >= c.extract_ts
ASOF JOIN seen_nation n ON c_nationkey = n_nationkey AND as_of_ts >= n.extract_ts
ASOF JOIN seen_region r ON n_regionkey = r_regionkey AND as_of_ts >= r.extract_ts
GROUP BY ALL
