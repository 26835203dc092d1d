SELECT file_name, line_no, ingested_at, line, reason FROM checked WHERE reason IS NOT NULL
