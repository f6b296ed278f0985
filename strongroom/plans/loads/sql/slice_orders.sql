SELECT * EXCLUDE (cut, source_table) FROM cut_order WHERE cut.purpose = 'day'
