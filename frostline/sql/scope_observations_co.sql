SELECT file_name, line_no, ingested_at, line FROM dly_lines
WHERE substring(line, 1, 11) IN (SELECT station_id FROM catalog WHERE state = 'CO')
