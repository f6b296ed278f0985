SELECT details.hk_order, snapshot_ts, max(details.extract_ts) AS order_valid_from,
    max(status.extract_ts) AS status_valid_from
FROM (SELECT DISTINCT extract_ts AS snapshot_ts FROM erp_orders)
JOIN stable_order details ON details.extract_ts <= snapshot_ts
JOIN volatile_order status ON status.hk_order = details.hk_order AND status.extract_ts <= snapshot_ts
GROUP BY ALL
