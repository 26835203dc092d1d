, places AS (
    SELECT DISTINCT station_id, latitude, longitude FROM catalog
), pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
        CAST(round(1000 * min(2 * 6371 * asin(least(1, sqrt(power(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(a.longitude - b.longitude) / 2), 2)))))) AS BIGINT) AS distance_m
    FROM places a JOIN places b ON a.station_id <> b.station_id
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY station_id ORDER BY distance_m, neighbour_id) AS INTEGER) AS rank
    FROM pairs WHERE distance_m <= 100000
)
SELECT station_id, neighbour_id, distance_m, rank FROM ranked WHERE rank <= 10
