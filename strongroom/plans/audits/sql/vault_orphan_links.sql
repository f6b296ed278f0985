WITH ends AS (
    SELECT 'lnk_nation_region' AS link_name, hlk_nation_region AS link_key, [hk_nation, hk_region] AS parent_keys
    FROM hashed_nation
    UNION SELECT 'lnk_customer_nation', hlk_customer_nation, [hk_customer, hk_nation] FROM hashed_customer
    UNION SELECT 'lnk_supplier_nation', hlk_supplier_nation, [hk_supplier, hk_nation] FROM hashed_supplier
    UNION SELECT 'lnk_order_customer', hlk_order_customer, [hk_order, hk_customer] FROM hashed_order
    UNION SELECT 'lnk_part_supplier', hlk_part_supplier, [hk_part, hk_supplier] FROM hashed_offer
    UNION SELECT 'lnk_lineitem', hlk_lineitem, [hk_order, hlk_part_supplier] FROM hashed_line
),
pairs (link_name, place, parent_name) AS (
    VALUES ('lnk_nation_region', 1, 'hub_nation'), ('lnk_nation_region', 2, 'hub_region'),
        ('lnk_customer_nation', 1, 'hub_customer'), ('lnk_customer_nation', 2, 'hub_nation'),
        ('lnk_supplier_nation', 1, 'hub_supplier'), ('lnk_supplier_nation', 2, 'hub_nation'),
        ('lnk_order_customer', 1, 'hub_order'), ('lnk_order_customer', 2, 'hub_customer'),
        ('lnk_part_supplier', 1, 'hub_part'), ('lnk_part_supplier', 2, 'hub_supplier'),
        ('lnk_lineitem', 1, 'hub_order'), ('lnk_lineitem', 2, 'lnk_part_supplier')
),
link_rows AS (
    SELECT link_name, parent_name, parent_keys[place] AS parent_key, load_dts
    FROM pairs LEFT JOIN (FROM ends JOIN whole_vault ON table_name = link_name AND hash_key = link_key)
        USING (link_name)
)
SELECT link_name, parent_name, count(parent_key) AS link_rows,
    count(parent_key) FILTER (hash_key IS NULL) AS orphan_rows,
    count(DISTINCT parent_key) FILTER (hash_key IS NULL) AS missing_parents,
    count(*) FILTER (whole_vault.load_dts > link_rows.load_dts) AS early_rows
FROM link_rows LEFT JOIN whole_vault ON table_name = parent_name AND hash_key = parent_key
GROUP BY link_name, parent_name
