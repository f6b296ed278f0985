WITH staged(source_table, row_id, extract_ts, hash_key, hashdiff_main, hashdiff_volatile) AS (
    SELECT 'erp_region', row_id, extract_ts, hk_region, stable_diff, NULL FROM hashed_region
    UNION ALL SELECT 'erp_nation', row_id, extract_ts, hk_nation, stable_diff, NULL FROM hashed_nation
    UNION ALL SELECT 'erp_customer', row_id, extract_ts, hk_customer, stable_diff, volatile_diff FROM hashed_customer
    UNION ALL SELECT 'erp_supplier', row_id, extract_ts, hk_supplier, stable_diff, volatile_diff FROM hashed_supplier
    UNION ALL SELECT 'erp_part', row_id, extract_ts, hk_part, stable_diff, NULL FROM hashed_part
    UNION ALL SELECT 'erp_partsupp', row_id, extract_ts, hlk_part_supplier, stable_diff, NULL FROM hashed_offer
    UNION ALL SELECT 'erp_orders', row_id, extract_ts, hk_order, stable_diff, volatile_diff FROM hashed_order
    UNION ALL SELECT 'erp_lineitem', row_id, extract_ts, hlk_lineitem, stable_diff, volatile_diff FROM hashed_line
)
SELECT load_kind, replace(replace(source_table, 'erp_', 'v_src_'), 'orders', 'order') AS view_name, row_id,
    count(*) AS copies, hash_key, hashdiff_main, hashdiff_volatile
FROM (
    SELECT 'full' AS load_kind, * FROM staged QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY source_table)
    UNION ALL
    SELECT 'dated', * FROM staged SEMI JOIN (FROM cut_rows WHERE purpose = 'day') USING (source_table, row_id)
)
GROUP BY ALL
