WITH known AS (
    SELECT moment, extract_ts
    FROM (SELECT DISTINCT extract_ts, unnest(['loaded', 'repaired']) AS moment FROM extracts)
    QUALIFY moment = 'repaired' OR dense_rank() OVER (ORDER BY extract_ts) != 2
),
vaults AS (
    SELECT * FROM (
        SELECT moment, table_name, hash_key, extract_ts AS load_dts, arg_max(hashdiff, row_id) AS hashdiff
        FROM offered JOIN known USING (extract_ts) GROUP BY ALL
    )
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff, 1, '') OVER (PARTITION BY moment, table_name, hash_key
        ORDER BY load_dts)
),
current_names AS (
    SELECT moment, table_name, own_key, arg_max_null(own_name, load_dts) AS own_name
    FROM vaults NATURAL JOIN (
        SELECT 'sat_customer' AS table_name, hk_customer AS hash_key, extract_ts AS load_dts, c_custkey AS own_key,
            c_name AS own_name
        FROM seen_customer
        UNION ALL SELECT 'sat_nation', hk_nation, extract_ts, n_nationkey, n_name FROM seen_nation
        UNION ALL SELECT 'sat_region', hk_region, extract_ts, r_regionkey, r_name FROM seen_region
    )
    GROUP BY ALL
),
mart_groups AS (
    SELECT DISTINCT moment, r_name, n_name, c_name
    FROM (SELECT DISTINCT moment, o_custkey AS c_custkey FROM erp_orders NATURAL JOIN known WHERE o_orderkey IS NOT NULL)
    NATURAL JOIN (SELECT DISTINCT moment, c_custkey, c_nationkey AS n_nationkey FROM erp_customer NATURAL JOIN known)
    NATURAL JOIN (SELECT DISTINCT moment, n_nationkey, n_regionkey FROM erp_nation NATURAL JOIN known)
    NATURAL JOIN (FROM current_names WHERE table_name = 'sat_customer') c(moment, c_table, c_custkey, c_name)
    NATURAL JOIN (FROM current_names WHERE table_name = 'sat_nation') n(moment, n_table, n_nationkey, n_name)
    NATURAL JOIN (FROM current_names WHERE table_name = 'sat_region') r(moment, r_table, n_regionkey, r_name)
)
SELECT moment, table_name, count(hash_key) AS row_count, count(DISTINCT hash_key) AS key_count,
    min(hash_key) AS min_hash_key, max(hash_key) AS max_hash_key, max(load_dts) AS last_load_dts
FROM (SELECT table_name, unnest(['loaded', 'repaired']) AS moment FROM vault_tables)
LEFT JOIN vaults USING (moment, table_name)
GROUP BY ALL
UNION ALL
SELECT moment, 'mart_orders_by_geo_customer', (SELECT count(*) FROM mart_groups g WHERE g.moment = m.moment),
    NULL, NULL, NULL, NULL
FROM (SELECT unnest(['loaded', 'repaired']) AS moment) m
