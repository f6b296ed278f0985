SELECT row_id, extract_ts, hk_customer, c_custkey AS cust_key, hk_nation, c_name, c_address, c_phone, c_mktsegment,
    c_comment, c_acctbal, stable_diff AS hashdiff_main, volatile_diff AS hashdiff_balance
FROM hashed_customer
