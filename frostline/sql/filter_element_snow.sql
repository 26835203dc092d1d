SELECT file_name, line_no, station_id, year, month FROM records WHERE element = 'SNOW'
