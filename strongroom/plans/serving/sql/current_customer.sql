WITH numbered AS (
    FROM seen_customer
    JOIN (SELECT extract_ts, rank() OVER (ORDER BY extract_ts DESC) AS age FROM erp_customer GROUP BY 1)
        USING (extract_ts)
    QUALIFY min(age) OVER (PARTITION BY hk_customer) = 1
),
starts AS (
    FROM numbered
    WINDOW timeline AS (PARTITION BY hk_customer ORDER BY extract_ts)
    QUALIFY stable_diff != lag(stable_diff, 1, '') OVER timeline OR lag(age) OVER timeline != age + 1
)
SELECT hk_customer, c_custkey AS cust_key, c_name, c_address, c_phone, c_mktsegment, c_comment,
    extract_ts AS valid_from
FROM starts
QUALIFY age = min(age) OVER (PARTITION BY hk_customer)
