SELECT day.table_name, day.hash_key, day.load_dts, day.hashdiff
FROM (FROM cut_vault WHERE purpose = 'day') day
ASOF LEFT JOIN whole_vault stored
    ON day.table_name = stored.table_name AND day.hash_key = stored.hash_key AND day.load_dts > stored.load_dts
WHERE stored.hash_key IS NULL OR stored.hashdiff != day.hashdiff
