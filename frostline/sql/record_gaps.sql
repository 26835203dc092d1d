, present AS (
    SELECT DISTINCT station_id, element, year * 12 + CAST(month AS INTEGER) - 1 AS n
    FROM records WHERE regexp_full_match(month, '0[1-9]|1[0-2]')
), steps AS (
    SELECT *, lag(n) OVER (PARTITION BY station_id, element ORDER BY n) + 1 AS start FROM present
)
SELECT station_id, element, CAST(floor(start / 12.0) AS INTEGER) AS start_year,
    CAST(start - 12 * floor(start / 12.0) + 1 AS INTEGER) AS start_month, CAST(n - start AS BIGINT) AS months
FROM steps WHERE n > start
