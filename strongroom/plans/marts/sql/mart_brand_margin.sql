SELECT p_brand, date_trunc('month', l_shipdate)::DATE AS ship_month, count(*) AS lines_cnt,
    sum(net)::DOUBLE AS net_amount, sum(line_cost)::DOUBLE AS cost_amount, sum(net - line_cost)::DOUBLE AS margin_amount
FROM (
    SELECT p_brand, l_shipdate, l_quantity::DECIMAL(19, 2) * ps_supplycost::DECIMAL(18, 2) AS line_cost,
        l_extendedprice::DECIMAL(19, 2) * (1 - coalesce(l_discount, 0)::DECIMAL(18, 2)) AS net
    FROM (SELECT DISTINCT ON (hlk_lineitem) * FROM stable_line ORDER BY extract_ts DESC)
    JOIN (SELECT DISTINCT ON (hlk_part_supplier) * FROM stable_offer ORDER BY extract_ts DESC) USING (hlk_part_supplier)
    JOIN (SELECT DISTINCT ON (hk_part) * FROM stable_part ORDER BY extract_ts DESC) ON l_partkey = p_partkey
)
WHERE l_shipdate IS NOT NULL AND net IS NOT NULL AND line_cost IS NOT NULL
GROUP BY ALL
