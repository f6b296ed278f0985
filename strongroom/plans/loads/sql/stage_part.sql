SELECT row_id, extract_ts, hk_part, p_partkey AS part_key, p_name, p_mfgr, p_brand, p_type, p_size, p_container,
    p_retailprice, p_comment, stable_diff AS hashdiff
FROM hashed_part
