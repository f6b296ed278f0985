WITH loads AS (
    SELECT o_orderdate, min(extracts.extract_ts) AS loaded_from
    FROM (SELECT DISTINCT o_orderdate FROM seen_order)
    JOIN extracts ON source_table = 'erp_orders' AND make_timestamp(epoch_us(extract_ts))::DATE > o_orderdate
    GROUP BY ALL
),
dated AS (
    SELECT o_orderdate AS load_date, o_orderkey, extract_ts, loaded_from,
        (o_custkey, o_orderstatus, o_totalprice, o_orderpriority, o_clerk, o_shippriority, o_comment) AS content
    FROM seen_order JOIN loads USING (o_orderdate)
)
SELECT load_date, count(loaded.extract_ts) AS loaded_orders,
    count(*) FILTER (loaded.extract_ts IS NULL) AS late_orders,
        count(*) FILTER (newest.extract_ts IS NULL) AS gone_orders,
    count(*) FILTER (loaded.extract_ts <= newest.extract_ts AND loaded.content IS DISTINCT FROM newest.content)
        AS changed_orders
FROM (FROM dated WHERE extract_ts = loaded_from) loaded
FULL JOIN (FROM dated WHERE extract_ts = (SELECT max(extract_ts) FROM erp_orders)) newest USING (load_date, o_orderkey)
GROUP BY load_date
HAVING late_orders + gone_orders + changed_orders > 0
