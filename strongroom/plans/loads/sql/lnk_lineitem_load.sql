SELECT hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM hashed_line
WHERE hlk_lineitem IS NOT NULL
GROUP BY ALL
