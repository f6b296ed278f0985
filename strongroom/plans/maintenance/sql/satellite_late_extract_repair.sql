WITH before_repair AS (
    FROM seen_offer
    WHERE extract_ts IS DISTINCT FROM (SELECT list(DISTINCT extract_ts ORDER BY extract_ts)[2] FROM erp_partsupp)
    QUALIFY stable_diff != lag(stable_diff, 1, '') OVER (PARTITION BY hlk_part_supplier ORDER BY extract_ts)
)
SELECT ps_partkey, ps_suppkey, extract_ts AS valid_from, ps_availqty, ps_supplycost, ps_comment,
    if(count(*) = 2, 'kept', min(alone)) AS action
FROM (SELECT *, 'withdrawn' AS alone FROM before_repair UNION ALL SELECT *, 'inserted' FROM stable_offer)
GROUP BY ALL
