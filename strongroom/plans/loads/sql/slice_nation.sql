SELECT * EXCLUDE (cut, source_table) FROM cut_nation WHERE cut.purpose = 'day'
