WITH observed AS (
    FROM (
        SELECT c_custkey, extract_ts AS valid_from, row_id AS number, c_acctbal, 'erp' AS record_source,
            false AS is_deleted
        FROM erp_customer
        UNION ALL SELECT c_custkey, change_ts, msg_id, c_acctbal, 'feed', deleted IS TRUE FROM feed_customer
    )
    WHERE c_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey, valid_from ORDER BY record_source = 'feed' DESC, number DESC) = 1
)
SELECT upper(md5(c_custkey::VARCHAR)) AS hk_customer, valid_from,
    if(is_deleted, earlier_balance, c_acctbal) AS c_acctbal, record_source, is_deleted
FROM (
    SELECT *, lag(c_acctbal) OVER timeline AS earlier_balance, lag(NOT is_deleted, 1, false) OVER timeline AS was_live
    FROM observed WINDOW timeline AS (PARTITION BY c_custkey ORDER BY valid_from)
)
WHERE if(is_deleted, was_live, NOT was_live OR c_acctbal IS DISTINCT FROM earlier_balance)
