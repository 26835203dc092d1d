SELECT file_name, line_no, station_id, year, month, element, day, value, mflag, qflag, sflag FROM record_days
