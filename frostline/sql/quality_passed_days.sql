SELECT file_name, line_no, station_id, year, month, day, value, element FROM record_days WHERE qflag IN (' ', chr(0))
