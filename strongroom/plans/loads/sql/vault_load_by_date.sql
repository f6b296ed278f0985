SELECT table_name, hash_key, load_dts, hashdiff FROM cut_vault WHERE purpose = 'day'
