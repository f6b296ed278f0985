SELECT origin.n_name AS supplier_country, destination.n_name AS customer_country,
    date_trunc('month', o_orderdate)::DATE AS order_month, count(*) AS lines_cnt,
    count(DISTINCT o_orderkey) AS orders_cnt, sum(net)::DOUBLE AS net_amount
FROM priced_line
JOIN last_supplier ON l_suppkey = s_suppkey
JOIN last_nation origin ON s_nationkey = origin.n_nationkey
JOIN last_order ON l_orderkey = o_orderkey
JOIN last_customer ON o_custkey = c_custkey
JOIN last_nation destination ON c_nationkey = destination.n_nationkey
GROUP BY ALL
