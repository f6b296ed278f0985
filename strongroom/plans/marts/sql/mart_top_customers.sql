SELECT nation_key, (row_number() OVER (PARTITION BY nation_key ORDER BY amount DESC, cust_key))::INTEGER AS amount_rank,
    customer_country, cust_key, customer_name, orders_cnt, amount::DOUBLE AS orders_amount,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY nation_key), 0)::DOUBLE AS nation_share
FROM (
    SELECT n_nationkey AS nation_key, n_name AS customer_country, c_custkey AS cust_key, c_name AS customer_name,
        count(*) AS orders_cnt, sum(o_totalprice::DECIMAL(18, 2)) AS amount
    FROM last_order JOIN last_customer ON o_custkey = c_custkey JOIN last_nation ON c_nationkey = n_nationkey
    WHERE o_totalprice IS NOT NULL
    GROUP BY ALL
)
QUALIFY amount_rank <= 10
