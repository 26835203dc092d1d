SELECT lower(m.element) AS element, s.scope, m.year, count(*) AS records, CAST(sum(m.value) // count(*) AS BIGINT) AS value
FROM monthly m JOIN latest_ranked l ON m.rid = l.rid AND l.version_rank = 1 JOIN scope_members s ON m.station_id = s.station_id
GROUP BY ALL
