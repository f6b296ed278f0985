WITH named AS (
    SELECT 'lnk_order_customer' AS link_name, o_orderkey AS child_key, o_custkey AS parent, extract_ts, row_id
    FROM erp_orders
    UNION ALL SELECT 'lnk_customer_nation', c_custkey, c_nationkey, extract_ts, row_id FROM erp_customer
    UNION ALL SELECT 'lnk_supplier_nation', s_suppkey, s_nationkey, extract_ts, row_id FROM erp_supplier
    UNION ALL SELECT 'lnk_nation_region', n_nationkey, n_regionkey, extract_ts, row_id FROM erp_nation
)
SELECT link_name, child_key, count(DISTINCT parent) AS parent_count,
    last(parent ORDER BY loaded, parent) FILTER (parent IS NOT NULL) AS newest_link_parent,
    last(parent ORDER BY extract_ts, row_id) AS current_parent
FROM (SELECT *, min(extract_ts) OVER (PARTITION BY link_name, child_key, parent) AS loaded FROM named)
WHERE child_key IS NOT NULL
GROUP BY link_name, child_key
HAVING parent_count > 1
