, valid AS (
    SELECT d.station_id, d.year, d.month, d.element, d.day, d.value
    FROM record_days d JOIN latest_ranked l ON d.rid = l.rid AND l.version_rank = 1
    WHERE d.qflag IN (' ', chr(0)) AND d.element IN ('SNOW', 'TAVG', 'TMIN', 'TMAX')
        AND d.value > CASE WHEN d.element = 'SNOW' THEN 0 ELSE -9999 END
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, element, month ORDER BY value) AS place,
        count(*) OVER (PARTITION BY station_id, element, month) AS n
    FROM valid
), quartiles AS (
    SELECT station_id, element, month, max(value) FILTER (WHERE place = (n + 3) // 4) AS q1, max(value) FILTER (WHERE place = (3 * n + 3) // 4) AS q3
    FROM placed GROUP BY ALL
), bounds AS (
    SELECT station_id, element, month, CAST(q1 - 3 * (q3 - q1) AS BIGINT) AS low, CAST(q3 + 3 * (q3 - q1) AS BIGINT) AS high FROM quartiles
)
SELECT v.station_id, v.year, v.month, v.element, CAST(v.day AS INTEGER) AS day, v.value, b.low, b.high
FROM valid v JOIN bounds b ON v.station_id = b.station_id AND v.element = b.element AND v.month = b.month
WHERE v.value < b.low OR v.value > b.high
