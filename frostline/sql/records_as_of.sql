, as_of_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, year, month, element
        ORDER BY ingested_at DESC NULLS LAST, file_name DESC, line_no DESC) AS version_rank
    FROM records
    WHERE ingested_at IS NULL OR ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT station_id, year, month, element, file_name, line_no, ingested_at, line FROM as_of_ranked WHERE version_rank = 1
