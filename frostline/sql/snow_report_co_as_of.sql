, as_of_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, year, month, element
        ORDER BY ingested_at DESC NULLS LAST, file_name DESC, line_no DESC) AS version_rank
    FROM records
    WHERE ingested_at IS NULL OR ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT m.year, CAST(sum(m.value) // count(*) AS BIGINT) AS value
FROM monthly m JOIN as_of_ranked l ON m.rid = l.rid
WHERE l.version_rank = 1 AND m.element = 'SNOW' AND m.station_id IN (SELECT station_id FROM scope_members WHERE scope = 'co')
GROUP BY m.year
