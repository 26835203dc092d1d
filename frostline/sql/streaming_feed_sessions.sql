, stepped AS (
    SELECT station_id, ingested_at,
        coalesce(ingested_at - lag(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at) > INTERVAL 48 HOURS, true) AS starts
    FROM records WHERE ingested_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY station_id ORDER BY ingested_at) AS stretch FROM stepped
)
SELECT station_id, min(ingested_at) AS first_at, max(ingested_at) AS last_at, count(*) AS lines FROM numbered GROUP BY station_id, stretch
