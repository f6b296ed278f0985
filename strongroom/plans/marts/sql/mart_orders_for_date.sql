WITH o AS (FROM cut_order WHERE cut.purpose = 'day'), c AS (FROM cut_customer WHERE cut.purpose = 'day'),
    n AS (FROM cut_nation WHERE cut.purpose = 'day'), r AS (FROM cut_region WHERE cut.purpose = 'day')
SELECT r_name AS region, n_name AS customer_country, c_name AS customer_name, count(DISTINCT o_orderkey) AS orders_cnt,
    round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
FROM (SELECT DISTINCT o_orderkey, o_custkey AS c_custkey FROM o)
NATURAL JOIN (SELECT DISTINCT c_custkey, c_nationkey AS n_nationkey FROM c)
NATURAL JOIN (SELECT DISTINCT n_nationkey, n_regionkey AS r_regionkey FROM n)
NATURAL JOIN (SELECT o_orderkey, arg_max_null(o_totalprice, row_id) AS o_totalprice FROM o GROUP BY ALL)
NATURAL JOIN (SELECT c_custkey, arg_max_null(c_name, row_id) AS c_name FROM c GROUP BY ALL)
NATURAL JOIN (SELECT n_nationkey, arg_max_null(n_name, row_id) AS n_name FROM n GROUP BY ALL)
NATURAL JOIN (SELECT r_regionkey, arg_max_null(r_name, row_id) AS r_name FROM r GROUP BY ALL)
GROUP BY ALL
