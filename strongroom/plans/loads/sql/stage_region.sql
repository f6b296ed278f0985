SELECT row_id, extract_ts, hk_region, r_regionkey AS region_key, r_name, r_comment, stable_diff AS hashdiff
FROM hashed_region
