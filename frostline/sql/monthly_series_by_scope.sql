SELECT s.scope, m.element, m.year, m.month, count(*) AS records, CAST(sum(m.value) // count(*) AS BIGINT) AS value
FROM monthly m JOIN scope_members s ON m.station_id = s.station_id
WHERE m.element IN ('SNOW', 'TAVG')
GROUP BY ALL
