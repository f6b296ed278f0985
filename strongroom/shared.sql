-- Named subqueries for the statements in the sql folders, in DuckDB's dialect.
WITH
-- hashed_X: every source row with its hashes as upper-case hex.
-- concat() reads a null as '', whereas || passes it on.
hashed_region AS (
    SELECT *, upper(md5(r_regionkey::VARCHAR)) AS hk_region,
        upper(md5(concat(r_name, '|', r_comment))) AS stable_diff
    FROM erp_region
),
hashed_nation AS (
    SELECT *, upper(md5(n_nationkey::VARCHAR)) AS hk_nation, upper(md5(n_regionkey::VARCHAR)) AS hk_region,
        upper(md5(hk_nation || '|' || hk_region)) AS hlk_nation_region,
        upper(md5(concat(n_name, '|', n_comment))) AS stable_diff
    FROM erp_nation
),
hashed_customer AS (
    SELECT *, upper(md5(c_custkey::VARCHAR)) AS hk_customer, upper(md5(c_nationkey::VARCHAR)) AS hk_nation,
        upper(md5(hk_customer || '|' || hk_nation)) AS hlk_customer_nation,
        upper(md5(concat(c_name, '|', c_address, '|', c_phone, '|', c_mktsegment, '|', c_comment))) AS stable_diff,
        upper(md5(concat(c_acctbal::DECIMAL(18, 2)))) AS volatile_diff
    FROM erp_customer
),
hashed_supplier AS (
    SELECT *, upper(md5(s_suppkey::VARCHAR)) AS hk_supplier, upper(md5(s_nationkey::VARCHAR)) AS hk_nation,
        upper(md5(hk_supplier || '|' || hk_nation)) AS hlk_supplier_nation,
        upper(md5(concat(s_name, '|', s_address, '|', s_phone, '|', s_comment))) AS stable_diff,
        upper(md5(concat(s_acctbal::DECIMAL(18, 2)))) AS volatile_diff
    FROM erp_supplier
),
hashed_part AS (
    SELECT *, upper(md5(p_partkey::VARCHAR)) AS hk_part,
        upper(md5(concat(p_name, '|', p_mfgr, '|', p_brand, '|', p_type, '|', p_size, '|', p_container, '|',
            p_retailprice::DECIMAL(18, 2), '|', p_comment))) AS stable_diff
    FROM erp_part
),
hashed_offer AS (
    SELECT *, upper(md5(ps_partkey::VARCHAR)) AS hk_part, upper(md5(ps_suppkey::VARCHAR)) AS hk_supplier,
        upper(md5(hk_part || '|' || hk_supplier)) AS hlk_part_supplier,
        upper(md5(concat(ps_availqty, '|', ps_supplycost::DECIMAL(18, 2), '|', ps_comment))) AS stable_diff
    FROM erp_partsupp
),
hashed_order AS (
    SELECT *, upper(md5(o_orderkey::VARCHAR)) AS hk_order, upper(md5(o_custkey::VARCHAR)) AS hk_customer,
        upper(md5(hk_order || '|' || hk_customer)) AS hlk_order_customer,
        upper(md5(concat(o_totalprice::DECIMAL(18, 2), '|', o_orderdate, '|', o_orderpriority, '|', o_clerk, '|',
            o_shippriority, '|', o_comment))) AS stable_diff,
        upper(md5(concat(o_orderstatus))) AS volatile_diff
    FROM erp_orders
),
hashed_line AS (
    SELECT *, upper(md5(l_orderkey::VARCHAR)) AS hk_order,
        upper(md5(upper(md5(l_partkey::VARCHAR) || '|' || md5(l_suppkey::VARCHAR)))) AS hlk_part_supplier,
        upper(md5(hk_order || '|' || hlk_part_supplier || '|' || l_linenumber)) AS hlk_lineitem,
        concat(l_quantity::DECIMAL(18, 2), '|', l_extendedprice::DECIMAL(18, 2), '|',
            l_discount::DECIMAL(18, 2), '|', l_tax::DECIMAL(18, 2)) AS price_text,
        concat(l_returnflag, '|', l_shipdate, '|', l_commitdate, '|', l_receiptdate, '|',
            l_shipinstruct, '|', l_shipmode, '|', l_comment) AS delivery_text,
        upper(md5(price_text || '|' || delivery_text)) AS stable_diff,
        upper(md5(concat(l_linestatus))) AS volatile_diff
    FROM erp_lineitem
),

-- seen_X: the deciding row per key and extract.
seen_region AS (
    FROM hashed_region WHERE hk_region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hk_region, extract_ts ORDER BY row_id DESC) = 1
),
seen_nation AS (
    FROM hashed_nation WHERE hk_nation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hk_nation, extract_ts ORDER BY row_id DESC) = 1
),
seen_customer AS (
    FROM hashed_customer WHERE hk_customer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hk_customer, extract_ts ORDER BY row_id DESC) = 1
),
seen_supplier AS (
    FROM hashed_supplier WHERE hk_supplier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hk_supplier, extract_ts ORDER BY row_id DESC) = 1
),
seen_part AS (
    FROM hashed_part WHERE hk_part IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hk_part, extract_ts ORDER BY row_id DESC) = 1
),
seen_offer AS (
    FROM hashed_offer WHERE hlk_part_supplier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hlk_part_supplier, extract_ts ORDER BY row_id DESC) = 1
),
seen_order AS (
    FROM hashed_order WHERE hk_order IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hk_order, extract_ts ORDER BY row_id DESC) = 1
),
seen_line AS (
    FROM hashed_line WHERE hlk_lineitem IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hlk_lineitem, extract_ts ORDER BY row_id DESC) = 1
),

-- last_X: each key's last sighting.
last_region AS (FROM seen_region QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hk_region)),
last_nation AS (FROM seen_nation QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hk_nation)),
last_customer AS (FROM seen_customer QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hk_customer)),
last_supplier AS (FROM seen_supplier QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hk_supplier)),
last_part AS (FROM seen_part QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hk_part)),
last_offer AS (FROM seen_offer QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hlk_part_supplier)),
last_order AS (FROM seen_order QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hk_order)),
last_line AS (FROM seen_line QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY hlk_lineitem)),

-- stable_X and volatile_X: the sightings that start a version of the one or the other satellite.
stable_region AS (
    FROM seen_region QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hk_region ORDER BY extract_ts)
),
stable_nation AS (
    FROM seen_nation QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hk_nation ORDER BY extract_ts)
),
stable_customer AS (
    FROM seen_customer QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hk_customer
        ORDER BY extract_ts)
),
stable_supplier AS (
    FROM seen_supplier QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hk_supplier
        ORDER BY extract_ts)
),
stable_part AS (
    FROM seen_part QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hk_part ORDER BY extract_ts)
),
stable_offer AS (
    FROM seen_offer QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hlk_part_supplier
        ORDER BY extract_ts)
),
stable_order AS (
    FROM seen_order QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hk_order ORDER BY extract_ts)
),
stable_line AS (
    FROM seen_line QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hlk_lineitem ORDER BY extract_ts)
),
volatile_customer AS (
    FROM seen_customer QUALIFY volatile_diff != lag(volatile_diff, 1, '') OVER (PARTITION BY hk_customer
        ORDER BY extract_ts)
),
volatile_supplier AS (
    FROM seen_supplier QUALIFY volatile_diff != lag(volatile_diff, 1, '') OVER (PARTITION BY hk_supplier
        ORDER BY extract_ts)
),
volatile_order AS (
    FROM seen_order QUALIFY volatile_diff != lag(volatile_diff, 1, '') OVER (PARTITION BY hk_order ORDER BY extract_ts)
),
volatile_line AS (
    FROM seen_line QUALIFY volatile_diff != lag(volatile_diff, 1, '') OVER (PARTITION BY hlk_lineitem
        ORDER BY extract_ts)
),

-- Every source row in one shape. key_text is null if any key column is; payload holds all other columns.
landed AS (
    SELECT 'erp_region' AS source_table, row_id, extract_ts, r_regionkey::VARCHAR AS key_text,
        to_json(struct_pack(r_name, r_comment)) AS payload
    FROM erp_region
    UNION ALL SELECT 'erp_nation', row_id, extract_ts, n_nationkey::VARCHAR,
        to_json(struct_pack(n_name, n_regionkey, n_comment))
    FROM erp_nation
    UNION ALL SELECT 'erp_customer', row_id, extract_ts, c_custkey::VARCHAR,
        to_json(struct_pack(c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment))
    FROM erp_customer
    UNION ALL SELECT 'erp_supplier', row_id, extract_ts, s_suppkey::VARCHAR,
        to_json(struct_pack(s_name, s_address, s_nationkey, s_phone, s_acctbal, s_comment))
    FROM erp_supplier
    UNION ALL SELECT 'erp_part', row_id, extract_ts, p_partkey::VARCHAR,
        to_json(struct_pack(p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment))
    FROM erp_part
    UNION ALL SELECT 'erp_partsupp', row_id, extract_ts, ps_partkey || '|' || ps_suppkey,
        to_json(struct_pack(ps_availqty, ps_supplycost, ps_comment))
    FROM erp_partsupp
    UNION ALL SELECT 'erp_orders', row_id, extract_ts, o_orderkey::VARCHAR,
        to_json(struct_pack(o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, o_clerk,
            o_shippriority, o_comment))
    FROM erp_orders
    UNION ALL SELECT 'erp_lineitem', row_id, extract_ts,
        l_orderkey || '|' || l_partkey || '|' || l_suppkey || '|' || l_linenumber,
        to_json(struct_pack(l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus, l_shipdate,
            l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment))
    FROM erp_lineitem
),
landed_seen AS (
    FROM landed WHERE key_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, key_text, extract_ts ORDER BY row_id DESC) = 1
),
extracts AS (SELECT DISTINCT source_table, extract_ts FROM landed),

-- What each keyed source row offers to each vault table.
offered AS (
    SELECT source_table, row_id, extract_ts, target[1] AS table_name, target[2] AS hash_key, target[3] AS hashdiff
    FROM (
        SELECT 'erp_region' AS source_table, row_id, extract_ts, unnest([
            ['hub_region', hk_region], ['sat_region', hk_region, stable_diff]
        ]) AS target FROM hashed_region WHERE hk_region IS NOT NULL
        UNION ALL SELECT 'erp_nation', row_id, extract_ts, unnest([
            ['hub_nation', hk_nation], ['lnk_nation_region', hlk_nation_region],
            ['sat_nation', hk_nation, stable_diff]
        ]) FROM hashed_nation WHERE hk_nation IS NOT NULL
        UNION ALL SELECT 'erp_customer', row_id, extract_ts, unnest([
            ['hub_customer', hk_customer], ['lnk_customer_nation', hlk_customer_nation],
            ['sat_customer', hk_customer, stable_diff], ['sat_customer_balance', hk_customer, volatile_diff]
        ]) FROM hashed_customer WHERE hk_customer IS NOT NULL
        UNION ALL SELECT 'erp_supplier', row_id, extract_ts, unnest([
            ['hub_supplier', hk_supplier], ['lnk_supplier_nation', hlk_supplier_nation],
            ['sat_supplier', hk_supplier, stable_diff], ['sat_supplier_balance', hk_supplier, volatile_diff]
        ]) FROM hashed_supplier WHERE hk_supplier IS NOT NULL
        UNION ALL SELECT 'erp_part', row_id, extract_ts, unnest([
            ['hub_part', hk_part], ['sat_part', hk_part, stable_diff]
        ]) FROM hashed_part WHERE hk_part IS NOT NULL
        UNION ALL SELECT 'erp_partsupp', row_id, extract_ts, unnest([
            ['lnk_part_supplier', hlk_part_supplier], ['sat_part_supplier', hlk_part_supplier, stable_diff]
        ]) FROM hashed_offer WHERE hlk_part_supplier IS NOT NULL
        UNION ALL SELECT 'erp_orders', row_id, extract_ts, unnest([
            ['hub_order', hk_order], ['lnk_order_customer', hlk_order_customer],
            ['sat_order', hk_order, stable_diff], ['sat_order_status', hk_order, volatile_diff]
        ]) FROM hashed_order WHERE hk_order IS NOT NULL
        UNION ALL SELECT 'erp_lineitem', row_id, extract_ts, unnest([
            ['lnk_lineitem', hlk_lineitem], ['sat_lineitem', hlk_lineitem, stable_diff],
            ['sat_lineitem_status', hlk_lineitem, volatile_diff]
        ]) FROM hashed_line WHERE hlk_lineitem IS NOT NULL
    )
    WHERE target[2] IS NOT NULL
),
vault_tables AS (
    SELECT unnest([
        'hub_customer', 'hub_nation', 'hub_order', 'hub_part', 'hub_region', 'hub_supplier', 'lnk_customer_nation',
        'lnk_lineitem', 'lnk_nation_region', 'lnk_order_customer', 'lnk_part_supplier', 'lnk_supplier_nation',
        'sat_customer', 'sat_customer_balance', 'sat_lineitem', 'sat_lineitem_status', 'sat_nation', 'sat_order',
        'sat_order_status', 'sat_part', 'sat_part_supplier', 'sat_region', 'sat_supplier', 'sat_supplier_balance'
    ]) AS table_name
),
-- The vault after loading every extract in turn.
whole_vault AS (
    SELECT * FROM (
        SELECT table_name, hash_key, extract_ts AS load_dts, arg_max(hashdiff, row_id) AS hashdiff
        FROM offered GROUP BY ALL
    )
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff, 1, '') OVER (PARTITION BY table_name, hash_key ORDER BY load_dts)
),

-- Slices: for the default day, for all dates, for each scheduled run and for each order date.
slicings AS (
    SELECT 'day' AS purpose, 0 AS run_id, 'infinity'::TIMESTAMPTZ AS load_ts, DATE '1998-04-22' AS load_date
    UNION ALL SELECT 'all', 0, 'infinity'::TIMESTAMPTZ, NULL
    UNION ALL SELECT 'schedule', run_id, load_ts, load_date FROM load_runs
    UNION ALL SELECT DISTINCT 'each', o_orderdate - DATE '1970-01-01', 'infinity'::TIMESTAMPTZ, o_orderdate
    FROM erp_orders WHERE o_orderdate IS NOT NULL
),
slice_reads AS (
    SELECT struct_pack(purpose, run_id) AS cut, load_date, source_table, max(extract_ts) AS extract_ts
    FROM slicings JOIN extracts ON extract_ts <= load_ts GROUP BY ALL
),
cut_order AS (
    SELECT cut, source_table, r.* FROM slice_reads JOIN erp_orders r USING (extract_ts)
    WHERE source_table = 'erp_orders' AND o_orderkey IS NOT NULL
        AND coalesce(o_orderdate = load_date, load_date IS NULL)
),
cut_line AS (
    SELECT s.cut, s.source_table, r.* FROM (SELECT DISTINCT cut, o_orderkey FROM cut_order) JOIN slice_reads s
        USING (cut)
    JOIN erp_lineitem r ON r.extract_ts = s.extract_ts AND l_orderkey = o_orderkey
    WHERE source_table = 'erp_lineitem' AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_linenumber IS NOT NULL
),
cut_customer AS (
    SELECT s.cut, s.source_table, r.* FROM (SELECT DISTINCT cut, o_custkey FROM cut_order) JOIN slice_reads s
        USING (cut)
    JOIN erp_customer r ON r.extract_ts = s.extract_ts AND c_custkey = o_custkey WHERE source_table = 'erp_customer'
),
cut_supplier AS (
    SELECT s.cut, s.source_table, r.* FROM (SELECT DISTINCT cut, l_suppkey FROM cut_line) JOIN slice_reads s USING (cut)
    JOIN erp_supplier r ON r.extract_ts = s.extract_ts AND s_suppkey = l_suppkey WHERE source_table = 'erp_supplier'
),
cut_part AS (
    SELECT s.cut, s.source_table, r.* FROM (SELECT DISTINCT cut, l_partkey FROM cut_line) JOIN slice_reads s USING (cut)
    JOIN erp_part r ON r.extract_ts = s.extract_ts AND p_partkey = l_partkey WHERE source_table = 'erp_part'
),
cut_offer AS (
    SELECT s.cut, s.source_table, r.*
    FROM (SELECT DISTINCT cut, l_partkey, l_suppkey FROM cut_line) JOIN slice_reads s USING (cut)
    JOIN erp_partsupp r ON r.extract_ts = s.extract_ts AND ps_partkey = l_partkey AND ps_suppkey = l_suppkey
    WHERE source_table = 'erp_partsupp'
),
cut_nation AS (
    SELECT s.cut, s.source_table, r.*
    FROM (SELECT cut, c_nationkey AS named FROM cut_customer UNION SELECT cut, s_nationkey FROM cut_supplier)
    JOIN slice_reads s USING (cut)
    JOIN erp_nation r ON r.extract_ts = s.extract_ts AND n_nationkey = named WHERE source_table = 'erp_nation'
),
cut_region AS (
    SELECT s.cut, s.source_table, r.* FROM (SELECT DISTINCT cut, n_regionkey FROM cut_nation) JOIN slice_reads s
        USING (cut)
    JOIN erp_region r ON r.extract_ts = s.extract_ts AND r_regionkey = n_regionkey WHERE source_table = 'erp_region'
),
cut_rows AS (
    SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_region
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_nation
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_customer
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_supplier
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_part
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_offer
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_order
    UNION ALL SELECT cut.purpose, cut.run_id, source_table, row_id FROM cut_line
),
-- What each slice would put into an empty vault.
cut_vault AS (
    SELECT purpose, run_id, table_name, hash_key, extract_ts AS load_dts, arg_max(hashdiff, row_id) AS hashdiff
    FROM cut_rows JOIN offered USING (source_table, row_id) GROUP BY ALL
),

-- Each line's and order's last row with what the marts need of it.
priced_line AS (
    SELECT *, l_extendedprice::DECIMAL(19, 2) * (1 - coalesce(l_discount, 0)::DECIMAL(18, 2)) AS net FROM last_line
),
placed_customer AS (
    SELECT c_custkey, c_mktsegment, r_name AS region, n_name AS customer_country
    FROM last_customer JOIN last_nation ON c_nationkey = n_nationkey JOIN last_region ON n_regionkey = r_regionkey
),
-- The newest message of each order that is not deleted.
fed_order AS (
    FROM (
        FROM feed_orders WHERE o_orderkey IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY change_ts DESC, msg_id DESC) = 1
    )
    WHERE deleted IS NOT TRUE
)
