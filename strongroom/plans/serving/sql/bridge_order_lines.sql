SELECT hlk_lineitem, hk_customer, hk_order, hk_part, hk_supplier,
    greatest(lines.loaded, buyers.loaded, offers.loaded) AS complete_from
FROM (SELECT hlk_lineitem, hk_order, hlk_part_supplier, min(extract_ts) AS loaded FROM hashed_line GROUP BY ALL) lines
JOIN (SELECT hk_order, hk_customer, min(extract_ts) AS loaded FROM hashed_order GROUP BY ALL) buyers USING (hk_order)
JOIN (SELECT hlk_part_supplier, hk_part, hk_supplier, min(extract_ts) AS loaded FROM hashed_offer GROUP BY ALL) offers
    USING (hlk_part_supplier)
WHERE hlk_lineitem IS NOT NULL AND hk_customer IS NOT NULL
