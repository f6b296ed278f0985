SELECT region, customer_country, count(*) AS orders_cnt,
    round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
FROM fed_order JOIN placed_customer ON o_custkey = c_custkey
GROUP BY ALL
