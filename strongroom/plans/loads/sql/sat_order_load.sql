SELECT hk_order, extract_ts AS load_dts, stable_diff AS hashdiff, o_totalprice, o_orderdate, o_orderpriority,
    o_clerk, o_shippriority, o_comment, 'erp' AS record_source, extract_ts AS valid_from,
    '9999-12-31 00:00:00' AS valid_to, false AS is_deleted
FROM stable_order
