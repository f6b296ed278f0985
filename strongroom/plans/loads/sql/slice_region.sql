SELECT * EXCLUDE (cut, source_table) FROM cut_region WHERE cut.purpose = 'day'
