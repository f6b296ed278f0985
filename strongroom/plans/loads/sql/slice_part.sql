SELECT * EXCLUDE (cut, source_table) FROM cut_part WHERE cut.purpose = 'day'
