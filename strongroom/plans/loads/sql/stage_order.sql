SELECT row_id, extract_ts, hk_order, o_orderkey AS order_key, hk_customer, o_totalprice, o_orderdate,
    o_orderpriority, o_clerk, o_shippriority, o_comment, o_orderstatus, stable_diff AS hashdiff_main,
    volatile_diff AS hashdiff_status
FROM hashed_order
