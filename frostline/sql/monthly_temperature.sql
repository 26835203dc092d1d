SELECT file_name, line_no, station_id, year, month, element, value FROM monthly WHERE element IN ('TAVG', 'TMIN', 'TMAX')
