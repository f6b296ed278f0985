WITH periods AS (
    SELECT *, lead(extract_ts) OVER (PARTITION BY c_custkey ORDER BY extract_ts) AS next_ts
    FROM (SELECT c_custkey, extract_ts FROM stable_customer UNION SELECT c_custkey, extract_ts FROM volatile_customer)
)
SELECT periods.c_custkey AS cust_key, periods.extract_ts AS valid_from,
    coalesce(strftime(make_timestamp(epoch_us(next_ts)), '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to,
    upper(md5(p.hk_customer || '|' || epoch_us(periods.extract_ts))) AS customer_sk,
    p.c_name, p.c_address, p.c_phone, p.c_mktsegment, p.c_comment, b.c_acctbal, next_ts IS NULL AS is_current
FROM periods
ASOF JOIN stable_customer p ON periods.c_custkey = p.c_custkey AND periods.extract_ts >= p.extract_ts
ASOF JOIN volatile_customer b ON periods.c_custkey = b.c_custkey AND periods.extract_ts >= b.extract_ts
