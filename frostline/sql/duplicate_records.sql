SELECT station_id, year, month, element, count(*) AS rows, count(DISTINCT substring(line, 1, 269)) AS versions
FROM records GROUP BY station_id, year, month, element HAVING count(*) >= 2
