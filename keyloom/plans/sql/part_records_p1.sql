SELECT * FROM part_records WHERE part = 'p1'
