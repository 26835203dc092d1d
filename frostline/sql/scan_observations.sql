SELECT file_name, line_no, ingested_at, substring(line, 1, 11) AS station_id, substring(line, 12, 4) AS year_text,
    substring(line, 16, 2) AS month, substring(line, 18, 4) AS element, line
FROM dly_lines
