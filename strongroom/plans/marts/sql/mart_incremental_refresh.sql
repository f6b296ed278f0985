WITH moments AS (
    SELECT 'old' AS side, max(extract_ts) AS until FROM erp_orders UNION ALL SELECT 'new', 'infinity'::TIMESTAMPTZ
),
marts AS (
    SELECT side, r_name AS region, n_name AS customer_country, c_name AS customer_name,
        count(DISTINCT o_orderkey) AS orders_cnt, round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
    FROM (SELECT DISTINCT side, o_orderkey, o_custkey AS c_custkey FROM erp_orders JOIN moments ON extract_ts < until)
    NATURAL JOIN (
        SELECT DISTINCT side, c_custkey, c_nationkey AS n_nationkey FROM erp_customer JOIN moments ON extract_ts < until
    )
    NATURAL JOIN (
        SELECT DISTINCT side, n_nationkey, n_regionkey AS r_regionkey FROM erp_nation JOIN moments ON extract_ts < until
    )
    NATURAL JOIN (
        SELECT side, o_orderkey, arg_max_null(o_totalprice, extract_ts) AS o_totalprice
        FROM stable_order JOIN moments ON extract_ts < until GROUP BY ALL
    )
    NATURAL JOIN (
        SELECT side, c_custkey, arg_max_null(c_name, extract_ts) AS c_name
        FROM stable_customer JOIN moments ON extract_ts < until GROUP BY ALL
    )
    NATURAL JOIN (
        SELECT side, n_nationkey, arg_max_null(n_name, extract_ts) AS n_name
        FROM stable_nation JOIN moments ON extract_ts < until GROUP BY ALL
    )
    NATURAL JOIN (
        SELECT side, r_regionkey, arg_max_null(r_name, extract_ts) AS r_name
        FROM stable_region JOIN moments ON extract_ts < until GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT region, customer_country, customer_name,
    max(orders_cnt) FILTER (side = 'new') AS orders_cnt, max(orders_amount) FILTER (side = 'new') AS orders_amount,
    CASE WHEN count(*) = 2 THEN 'update' WHEN min(side) = 'new' THEN 'insert' ELSE 'delete' END AS action
FROM marts
GROUP BY region, customer_country, customer_name
HAVING count(*) = count(DISTINCT (marts.orders_cnt, marts.orders_amount))
