SELECT load_date, table_name, count(*) AS rows_added,
    (sum(count(*)) OVER (PARTITION BY table_name ORDER BY load_date))::BIGINT AS rows_total
FROM (
    SELECT table_name, hash_key, min(load_date) AS load_date
    FROM cut_vault JOIN slicings USING (purpose, run_id)
    WHERE purpose = 'each' AND table_name NOT LIKE 'sat%'
    GROUP BY ALL
)
GROUP BY load_date, table_name
