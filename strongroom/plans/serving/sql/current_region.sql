WITH numbered AS (
    FROM seen_region
    JOIN (SELECT extract_ts, rank() OVER (ORDER BY extract_ts DESC) AS age FROM erp_region GROUP BY 1)
        USING (extract_ts)
    QUALIFY min(age) OVER (PARTITION BY hk_region) = 1
),
starts AS (
    FROM numbered
    WINDOW timeline AS (PARTITION BY hk_region ORDER BY extract_ts)
    QUALIFY stable_diff != lag(stable_diff, 1, '') OVER timeline OR lag(age) OVER timeline != age + 1
)
SELECT hk_region, r_regionkey AS region_key, r_name, r_comment, extract_ts AS valid_from
FROM starts
QUALIFY age = min(age) OVER (PARTITION BY hk_region)
