SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY year, month, element) AS line_no, substring(line, 1, 269) AS line
FROM latest_ranked WHERE version_rank = 1
