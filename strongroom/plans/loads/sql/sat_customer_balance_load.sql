SELECT hk_customer, extract_ts AS load_dts, volatile_diff AS hashdiff, c_acctbal, 'erp' AS record_source,
    extract_ts AS valid_from, '9999-12-31 00:00:00' AS valid_to, false AS is_deleted
FROM volatile_customer
