SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, o_custkey, o_orderdate, net::DOUBLE AS net_amount,
    (net * (1 + coalesce(l_tax, 0)::DECIMAL(18, 2)))::DOUBLE AS gross_amount, ps_supplycost AS unit_cost,
    (ps_supplycost::DECIMAL(19, 2) * l_quantity::DECIMAL(18, 2))::DOUBLE AS cost_amount
FROM priced_line
JOIN (SELECT hlk_lineitem, min(extract_ts) AS first_seen FROM seen_line GROUP BY ALL) USING (hlk_lineitem)
LEFT JOIN last_order ON o_orderkey = l_orderkey
ASOF LEFT JOIN seen_offer ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey AND first_seen >= seen_offer.extract_ts
