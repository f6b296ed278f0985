SELECT row_id, extract_ts, hk_supplier, s_suppkey AS supp_key, hk_nation, s_name, s_address, s_phone, s_comment,
    s_acctbal, stable_diff AS hashdiff_main, volatile_diff AS hashdiff_balance
FROM hashed_supplier
