SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag,
    l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment, status.l_linestatus,
    greatest(details.extract_ts, status.extract_ts) AS known_since
FROM (
    SELECT DISTINCT ON (hlk_lineitem) * FROM stable_line
    WHERE extract_ts <= TIMESTAMPTZ '1998-05-07 02:00:00+00' ORDER BY extract_ts DESC
) details
JOIN (
    SELECT DISTINCT ON (hlk_lineitem) hlk_lineitem, l_linestatus, extract_ts FROM volatile_line
    WHERE extract_ts <= TIMESTAMPTZ '1998-05-07 02:00:00+00' ORDER BY extract_ts DESC
) status USING (hlk_lineitem)
