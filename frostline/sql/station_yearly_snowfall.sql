SELECT station_id, year, count(*) AS months, CAST(sum(value) AS BIGINT) AS total, CAST(sum(value) // count(*) AS BIGINT) AS value
FROM monthly WHERE element = 'SNOW' GROUP BY station_id, year
