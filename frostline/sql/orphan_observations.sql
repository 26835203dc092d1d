SELECT station_id, count(*) AS lines, min(year) AS first_year, max(year) AS last_year
FROM records WHERE station_id NOT IN (SELECT station_id FROM catalog)
GROUP BY station_id
