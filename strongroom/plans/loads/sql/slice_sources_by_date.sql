SELECT replace(source_table, 'erp_', 'src_') AS slice_name, row_id, count(*) AS copies
FROM cut_rows
WHERE purpose = 'day'
GROUP BY ALL
