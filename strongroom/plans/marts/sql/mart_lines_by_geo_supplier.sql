SELECT s_suppkey AS supp_key, r_name AS region, n_name AS supplier_country, s_name AS supplier_name,
    count(*) AS lines_cnt, count(DISTINCT l_orderkey) AS orders_cnt, count(DISTINCT l_partkey) AS parts_cnt,
    count(*) FILTER (l_receiptdate > l_commitdate) AS late_lines, sum(net)::DOUBLE AS net_amount
FROM priced_line
JOIN last_supplier ON l_suppkey = s_suppkey
JOIN last_nation ON s_nationkey = n_nationkey
JOIN last_region ON n_regionkey = r_regionkey
GROUP BY ALL
