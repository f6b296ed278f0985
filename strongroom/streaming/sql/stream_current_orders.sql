SELECT o_orderkey, msg_id, change_ts, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk,
    o_shippriority, o_comment
FROM fed_order
