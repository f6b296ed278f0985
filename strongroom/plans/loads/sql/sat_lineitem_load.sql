SELECT hlk_lineitem, extract_ts AS load_dts, stable_diff AS hashdiff, l_quantity, l_extendedprice, l_discount,
    l_tax, l_returnflag, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment,
    'erp' AS record_source, extract_ts AS valid_from, '9999-12-31 00:00:00' AS valid_to, false AS is_deleted
FROM stable_line
