WITH RECURSIVE contacts AS (
    SELECT c_custkey, unnest([
        'phone ' || nullif(regexp_replace(c_phone, '[^0-9]', '', 'g'), ''),
        'address ' || nullif(translate(trim(c_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '')
    ]) AS contact
    FROM last_customer
),
matches AS (SELECT one.c_custkey AS account, other.c_custkey AS twin FROM contacts one JOIN contacts other
    USING (contact)),
joined (cust_key, account) AS (
    SELECT c_custkey, c_custkey FROM last_customer
    UNION SELECT cust_key, twin FROM joined JOIN matches USING (account)
)
SELECT cust_key, min(account) AS master_key, count(*) AS group_size,
    upper(md5(upper(md5(cust_key::VARCHAR) || '|' || md5(master_key::VARCHAR)))) AS hlk_same_as
FROM joined
GROUP BY cust_key
