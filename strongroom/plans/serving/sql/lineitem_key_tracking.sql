SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, min(extract_ts) AS first_seen, max(extract_ts) AS last_seen,
    count(*) AS times_seen, count(*) FILTER (earlier_age > age + 1) AS times_returned, min(age) = 1 AS is_present
FROM (
    SELECT *, lag(age) OVER (PARTITION BY hlk_lineitem ORDER BY extract_ts) AS earlier_age
    FROM seen_line
    JOIN (SELECT extract_ts, rank() OVER (ORDER BY extract_ts DESC) AS age FROM erp_lineitem GROUP BY 1)
        USING (extract_ts)
)
GROUP BY ALL
