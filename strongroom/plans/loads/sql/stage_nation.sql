SELECT row_id, extract_ts, hk_nation, n_nationkey AS nation_key, hk_region, n_name, n_comment,
    stable_diff AS hashdiff
FROM hashed_nation
