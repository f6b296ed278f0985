SELECT hlk_lineitem, extract_ts AS valid_from,
    coalesce(strftime(make_timestamp(epoch_us(next_ts)), '%Y-%m-%d %H:%M:%S'), '9999-12-31 00:00:00') AS valid_to,
    version_no, l_linestatus, next_ts IS NULL AS is_current
FROM (
    SELECT *, lead(extract_ts) OVER timeline AS next_ts, (row_number() OVER timeline)::INTEGER AS version_no
    FROM volatile_line WINDOW timeline AS (PARTITION BY hlk_lineitem ORDER BY extract_ts)
)
