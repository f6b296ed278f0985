-- After the repair, nothing tells that an extract was late.
SELECT table_name, hash_key, load_dts, hashdiff FROM whole_vault
