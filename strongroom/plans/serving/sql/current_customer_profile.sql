SELECT c.c_custkey AS cust_key, p.c_name, p.c_address, p.c_phone, p.c_mktsegment, p.c_comment, b.c_acctbal,
    greatest(p.extract_ts, b.extract_ts) AS changed_ts, n.n_name, r.r_name
FROM last_customer c
JOIN (SELECT DISTINCT ON (c_custkey) * FROM stable_customer ORDER BY extract_ts DESC) p USING (c_custkey)
JOIN (SELECT DISTINCT ON (c_custkey) * FROM volatile_customer ORDER BY extract_ts DESC) b USING (c_custkey)
LEFT JOIN last_nation home ON home.n_nationkey = c.c_nationkey
LEFT JOIN (SELECT DISTINCT ON (n_nationkey) * FROM stable_nation ORDER BY extract_ts DESC) n
    ON n.n_nationkey = c.c_nationkey
LEFT JOIN (SELECT DISTINCT ON (r_regionkey) * FROM stable_region ORDER BY extract_ts DESC) r
    ON r.r_regionkey = home.n_regionkey
