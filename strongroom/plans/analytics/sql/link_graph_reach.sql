WITH RECURSIVE edges AS (
    SELECT 'order ' || o_orderkey AS one, 'customer ' || o_custkey AS other FROM hashed_order
    WHERE hlk_order_customer IS NOT NULL
    UNION SELECT 'order ' || l_orderkey, unnest(['part ' || l_partkey, 'supplier ' || l_suppkey]) FROM last_line
    UNION SELECT 'part ' || ps_partkey, 'supplier ' || ps_suppkey FROM last_offer
),
arcs AS (SELECT one, other FROM edges UNION ALL SELECT other, one FROM edges),
reached (node, hops) USING KEY (node) AS (
    SELECT DISTINCT 'order ' || o_orderkey, 0 FROM erp_orders
    WHERE o_orderkey IS NOT NULL AND o_orderdate = DATE '1998-04-22'
    UNION ALL
    SELECT DISTINCT other, hops + 1 FROM reached JOIN arcs ON one = node
    WHERE other NOT IN (SELECT node FROM recurring.reached)
)
SELECT split_part(node, ' ', 1) AS node_type, split_part(node, ' ', 2)::BIGINT AS node_key, hops FROM reached
