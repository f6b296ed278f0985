WITH moves AS (
    FROM seen_customer
    QUALIFY c_nationkey IS DISTINCT FROM lag(c_nationkey) OVER (PARTITION BY c_custkey ORDER BY extract_ts)
)
SELECT hlk_customer_nation, hk_customer, hk_nation, extract_ts AS valid_from,
    coalesce(strftime(make_timestamp(epoch_us(next_ts)), '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to
FROM (SELECT *, lead(extract_ts) OVER (PARTITION BY c_custkey ORDER BY extract_ts) AS next_ts FROM moves)
WHERE c_nationkey IS NOT NULL
