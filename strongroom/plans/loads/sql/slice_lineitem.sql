SELECT * EXCLUDE (cut, source_table) FROM cut_line WHERE cut.purpose = 'day'
