SELECT s.state, m.year, CAST(sum(m.value) // count(*) AS BIGINT) AS value
FROM monthly m JOIN (SELECT DISTINCT station_id, state FROM catalog WHERE state <> '') s ON m.station_id = s.station_id
WHERE m.element = 'SNOW'
GROUP BY ALL
