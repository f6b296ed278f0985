WITH in_order AS (
    SELECT *, deleted IS TRUE AS is_deleted
    FROM (SELECT DISTINCT * FROM feed_customer WHERE c_custkey IS NOT NULL)
    QUALIFY change_ts > coalesce(max(change_ts) OVER (
        PARTITION BY c_custkey ORDER BY arrived_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
)
SELECT upper(md5(c_custkey::VARCHAR)) AS hk_customer, change_ts AS valid_from, arrived_ts AS load_dts,
    if(is_deleted, earlier_balance, c_acctbal) AS c_acctbal, is_deleted
FROM (
    SELECT *, lag(c_acctbal) OVER timeline AS earlier_balance, lag(NOT is_deleted, 1, false) OVER timeline AS was_live
    FROM in_order WINDOW timeline AS (PARTITION BY c_custkey ORDER BY arrived_ts, msg_id)
)
WHERE if(is_deleted, was_live, NOT was_live OR c_acctbal IS DISTINCT FROM earlier_balance)
