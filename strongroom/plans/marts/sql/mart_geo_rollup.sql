SELECT (3 - grouping(region) - grouping(customer_country) - grouping(c_mktsegment))::INTEGER AS grouping_level,
    region, customer_country, c_mktsegment, count(*) AS orders_cnt, count(DISTINCT c_custkey) AS customers_cnt,
    round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
FROM last_order JOIN placed_customer ON o_custkey = c_custkey
GROUP BY ROLLUP (region, customer_country, c_mktsegment)
HAVING count(*) > 0
