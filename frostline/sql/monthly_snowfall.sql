SELECT file_name, line_no, station_id, year, month, value FROM monthly WHERE element = 'SNOW'
