WITH retracted_vault AS (
    SELECT * FROM (
        SELECT table_name, hash_key, extract_ts AS load_dts, arg_max(hashdiff, row_id) AS hashdiff
        FROM offered
        WHERE extract_ts NOT IN (SELECT DISTINCT extract_ts FROM extracts ORDER BY 1 DESC LIMIT 1 OFFSET 1)
        GROUP BY ALL
    )
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff, 1, '') OVER (PARTITION BY table_name, hash_key ORDER BY load_dts)
)
SELECT *, 'withdrawn' AS action FROM (FROM whole_vault EXCEPT FROM retracted_vault)
UNION ALL SELECT *, 'inserted' FROM (FROM retracted_vault EXCEPT FROM whole_vault)
