SELECT row_id, extract_ts, hk_part, hk_supplier, hlk_part_supplier, ps_availqty, ps_supplycost, ps_comment,
    stable_diff AS hashdiff
FROM hashed_offer
