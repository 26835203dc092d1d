, points AS (
    SELECT 37 + 0.25 * a.k AS latitude, -109 + 0.25 * b.k AS longitude FROM range(17) a(k) CROSS JOIN range(29) b(k)
), distances AS (
    SELECT p.latitude, p.longitude, c.station_id,
        min(2 * 6371 * asin(least(1, sqrt(power(sin(radians(p.latitude - c.latitude) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(c.latitude)) * power(sin(radians(p.longitude - c.longitude) / 2), 2))))) AS km
    FROM points p CROSS JOIN catalog c GROUP BY ALL
), temperatures AS (
    SELECT l.station_id, l.year, l.month, m.value FROM latest_ranked l JOIN monthly m ON l.rid = m.rid
    WHERE l.version_rank = 1 AND l.element = 'TAVG' AND regexp_full_match(l.month, '0[1-9]|1[0-2]') AND m.temp_days > 0
)
SELECT CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, year, month, count(*) AS stations,
    sum(value / power(greatest(km, 1), 2)) / sum(1 / power(greatest(km, 1), 2)) AS value
FROM distances d JOIN temperatures t ON d.station_id = t.station_id WHERE km <= 100 GROUP BY ALL
