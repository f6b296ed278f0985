SELECT r_name AS region, n_name AS customer_country, c_name AS customer_name, count(*) AS orders_cnt,
    round(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(15, 2))))::DOUBLE AS orders_amount
FROM orders
JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
