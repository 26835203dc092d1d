, temperatures AS (
    SELECT station_id, year, month, value FROM record_days
    WHERE element = 'TAVG' AND qflag IN (' ', chr(0)) AND value > -9999
), normals AS (
    SELECT station_id, month, CAST(sum(value) // count(*) AS BIGINT) AS normal
    FROM temperatures WHERE year BETWEEN 1991 AND 2020 GROUP BY station_id, month
)
SELECT s.scope, t.year, count(*) AS days, CAST(sum(t.value - n.normal) // count(*) AS BIGINT) AS anomaly
FROM temperatures t JOIN normals n USING (station_id, month) JOIN scope_members s USING (station_id)
GROUP BY s.scope, t.year
