SELECT row_id, extract_ts, hk_order, hlk_part_supplier, l_linenumber, hlk_lineitem, l_quantity, l_extendedprice,
    l_discount, l_tax, l_returnflag, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment,
    l_linestatus, stable_diff AS hashdiff_main, volatile_diff AS hashdiff_status
FROM hashed_line
