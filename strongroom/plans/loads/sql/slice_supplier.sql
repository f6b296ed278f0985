SELECT * EXCLUDE (cut, source_table) FROM cut_supplier WHERE cut.purpose = 'day'
