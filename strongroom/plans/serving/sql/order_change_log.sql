WITH texts AS (
    SELECT o_orderkey, extract_ts, o_custkey::VARCHAR AS o_custkey, o_orderstatus,
        o_totalprice::DECIMAL(18, 2)::VARCHAR AS o_totalprice, o_orderdate::VARCHAR AS o_orderdate, o_orderpriority,
        o_clerk, o_shippriority::VARCHAR AS o_shippriority, o_comment
    FROM seen_order
)
SELECT o_orderkey AS order_key, extract_ts AS changed_ts, column_name, lag(new_value) OVER timeline AS old_value,
    new_value
FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
    o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment
))
WINDOW timeline AS (PARTITION BY o_orderkey, column_name ORDER BY extract_ts)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
