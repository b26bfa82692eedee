SELECT * FROM part_records
