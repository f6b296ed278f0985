-- load_dts is as stated when all rows come in one batch or in order; otherwise it may be later.
SELECT hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber, min(extract_ts) AS load_dts, 'erp' AS record_source
FROM seen_line
GROUP BY ALL
