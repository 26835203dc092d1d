, version_days AS (
    SELECT DISTINCT station_id, year, month, element, day, file_name, line_no, ingested_at, value, qflag IN (' ', chr(0)) AS passed
    FROM record_days
), compared AS (
    SELECT *, lag(value) OVER versions AS old_value, lag(passed) OVER versions AS old_passed
    FROM version_days
    WINDOW versions AS (PARTITION BY station_id, year, month, element, day ORDER BY ingested_at NULLS FIRST, file_name, line_no)
)
SELECT station_id, year, month, element, CAST(day AS INTEGER) AS day, file_name, line_no, ingested_at,
    old_value, value AS new_value, old_passed, passed AS new_passed
FROM compared WHERE old_value <> value OR old_passed <> passed
