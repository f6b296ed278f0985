SELECT r_name AS region, n_name AS customer_country, c_name AS customer_name, count(DISTINCT o_orderkey) AS orders_cnt,
    round(sum(o_totalprice::DECIMAL(18, 2)))::DOUBLE AS orders_amount
FROM (SELECT DISTINCT o_orderkey, o_custkey AS c_custkey FROM erp_orders)
NATURAL JOIN (SELECT DISTINCT c_custkey, c_nationkey AS n_nationkey FROM erp_customer)
NATURAL JOIN (SELECT DISTINCT n_nationkey, n_regionkey AS r_regionkey FROM erp_nation)
NATURAL JOIN (SELECT o_orderkey, arg_max_null(o_totalprice, extract_ts) AS o_totalprice FROM stable_order GROUP BY ALL)
NATURAL JOIN (SELECT c_custkey, arg_max_null(c_name, extract_ts) AS c_name FROM stable_customer GROUP BY ALL)
NATURAL JOIN (SELECT n_nationkey, arg_max_null(n_name, extract_ts) AS n_name FROM stable_nation GROUP BY ALL)
NATURAL JOIN (SELECT r_regionkey, arg_max_null(r_name, extract_ts) AS r_name FROM stable_region GROUP BY ALL)
GROUP BY ALL
