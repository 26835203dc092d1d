SELECT station_id, count(*) AS lines, count(DISTINCT (latitude, longitude)) AS positions, count(DISTINCT state) AS states
FROM catalog GROUP BY station_id HAVING count(*) >= 2
