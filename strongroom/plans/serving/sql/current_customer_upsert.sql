SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment,
    coalesce(change_ts, extract_ts) AS changed_ts
FROM (
    (SELECT DISTINCT ON (c_custkey) * FROM feed_customer WHERE c_custkey IS NOT NULL ORDER BY change_ts DESC,
        msg_id DESC)
    UNION ALL BY NAME
    FROM last_customer ANTI JOIN feed_customer USING (c_custkey)
    WHERE extract_ts = (SELECT max(extract_ts) FROM erp_customer)
)
WHERE deleted IS NOT TRUE
