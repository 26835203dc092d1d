SELECT file_name, line_no, station_id, year, month, day, value FROM record_days WHERE element = 'SNOW' AND qflag IN (' ', chr(0)) AND value > 0
