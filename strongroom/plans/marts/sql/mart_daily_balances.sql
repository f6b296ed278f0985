WITH messages AS (SELECT *, make_timestamp(epoch_us(change_ts))::DATE AS day FROM feed_customer),
states AS (
    FROM messages WHERE c_custkey IS NOT NULL
    UNION ALL BY NAME
    SELECT *, '-infinity'::DATE AS day FROM last_customer WHERE extract_ts = (SELECT max(extract_ts) FROM erp_customer)
)
SELECT balance_date, c_nationkey, count(*) AS customers_cnt, count(*) FILTER (c_acctbal < 0) AS overdrawn_cnt,
    sum(c_acctbal::DECIMAL(18, 2))::DOUBLE AS total_balance
FROM (
    SELECT DISTINCT ON (balance_date, c_custkey) balance_date, c_nationkey, c_acctbal, deleted
    FROM (SELECT DISTINCT day AS balance_date FROM messages) JOIN states ON day <= balance_date
    ORDER BY day DESC, change_ts DESC, msg_id DESC
)
WHERE deleted IS NOT TRUE
GROUP BY ALL
