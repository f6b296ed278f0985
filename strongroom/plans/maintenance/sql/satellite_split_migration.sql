SELECT table_name, hlk_lineitem, valid_from,
    (row_number() OVER (PARTITION BY table_name, hlk_lineitem ORDER BY valid_from))::INTEGER AS version_no
FROM (
    FROM (
        SELECT 'sat_lineitem_price' AS table_name, hlk_lineitem, extract_ts AS valid_from, price_text AS content
        FROM seen_line
        UNION ALL SELECT 'sat_lineitem_delivery', hlk_lineitem, extract_ts, delivery_text FROM seen_line
    )
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name, hlk_lineitem ORDER BY valid_from)
)
