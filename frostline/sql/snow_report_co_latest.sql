SELECT m.year, CAST(sum(m.value) // count(*) AS BIGINT) AS value
FROM monthly m JOIN latest_ranked l ON m.rid = l.rid
WHERE l.version_rank = 1 AND m.element = 'SNOW' AND m.station_id IN (SELECT station_id FROM scope_members WHERE scope = 'co')
GROUP BY m.year
