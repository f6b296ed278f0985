WITH closed AS (
    SELECT c_custkey FROM (SELECT DISTINCT ON (c_custkey) * FROM feed_customer ORDER BY change_ts DESC, msg_id DESC)
    WHERE deleted AND c_custkey IS NOT NULL
)
SELECT hk_customer, extract_ts AS valid_from, if(is_erased, NULL, stable_diff) AS hashdiff,
    if(is_erased, NULL, c_name) AS c_name, if(is_erased, NULL, c_address) AS c_address,
    if(is_erased, NULL, c_phone) AS c_phone, c_mktsegment, if(is_erased, NULL, c_comment) AS c_comment, is_erased
FROM (SELECT *, c_custkey IN (FROM closed) AS is_erased FROM stable_customer)
WHERE NOT is_erased OR extract_ts < (SELECT max(extract_ts) FROM erp_customer)
