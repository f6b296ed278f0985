SELECT hk_part, extract_ts AS load_dts, stable_diff AS hashdiff, p_name, p_mfgr, p_brand, p_type, p_size,
    p_container, p_retailprice, p_comment, 'erp' AS record_source, extract_ts AS valid_from,
    '9999-12-31 00:00:00' AS valid_to, false AS is_deleted
FROM stable_part
