SELECT * EXCLUDE (cut, source_table) FROM cut_customer WHERE cut.purpose = 'day'
