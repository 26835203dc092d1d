SELECT station_id, year, month, element, file_name, line_no, ingested_at, line FROM latest_ranked WHERE version_rank = 1
