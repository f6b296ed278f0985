SELECT * EXCLUDE (cut, source_table) FROM cut_offer WHERE cut.purpose = 'day'
