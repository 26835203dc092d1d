, places AS (
    SELECT DISTINCT station_id, latitude, longitude FROM catalog
), pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
        round(1000 * min(2 * 6371 * asin(least(1, sqrt(power(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(a.longitude - b.longitude) / 2), 2)))))) AS distance_m
    FROM places a JOIN places b ON a.station_id <> b.station_id
    GROUP BY ALL
), near AS (
    SELECT station_id, neighbour_id FROM pairs WHERE distance_m <= 100000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) <= 10
), months AS (
    SELECT m.station_id, m.year, m.month, m.value
    FROM monthly m JOIN latest_ranked l ON m.rid = l.rid AND l.version_rank = 1
    WHERE m.element = 'TAVG' AND m.usable > 0 AND regexp_full_match(m.month, '0[1-9]|1[0-2]')
), differences AS (
    SELECT a.station_id, a.year, a.month, a.value - avg(b.value) AS d
    FROM months a JOIN near p ON a.station_id = p.station_id JOIN months b ON b.station_id = p.neighbour_id AND b.year = a.year AND b.month = a.month
    GROUP BY a.station_id, a.year, a.month, a.value
), series AS (
    SELECT station_id, list(d ORDER BY year, month) AS ds, list(100 * year + CAST(month AS INTEGER) ORDER BY year, month) AS ends,
        count(*) AS n, avg(d) AS mean, stddev_pop(d) AS deviation
    FROM differences GROUP BY station_id HAVING count(*) >= 10 AND max(d) - min(d) > 1e-6
), tested AS (
    SELECT station_id, ends[k] AS last_month, k, list_avg(ds[k + 1 :]) - list_avg(ds[: k]) AS jump,
        k * power((list_avg(ds[: k]) - mean) / deviation, 2) + (n - k) * power((list_avg(ds[k + 1 :]) - mean) / deviation, 2) AS t
    FROM series, unnest(range(1, n)) AS cut(k)
), found AS (
    SELECT * FROM (SELECT *, max(t) OVER (PARTITION BY station_id) AS top FROM tested)
    WHERE top > 9 AND t >= top * (1 - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY k) = 1
)
SELECT m.station_id, m.year, m.month, m.value,
    m.value + CASE WHEN 100 * m.year + CAST(m.month AS INTEGER) <= f.last_month THEN f.jump ELSE 0 END AS adjusted
FROM months m LEFT JOIN found f ON m.station_id = f.station_id
