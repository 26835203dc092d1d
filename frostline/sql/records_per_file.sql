SELECT file_name, count(*) AS rows, count(DISTINCT line_no) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
    min(ingested_at) AS first_ingested_at
FROM checked GROUP BY file_name
