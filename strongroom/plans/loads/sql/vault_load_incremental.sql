SELECT table_name, hash_key, load_dts, hashdiff FROM whole_vault
