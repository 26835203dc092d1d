SELECT CAST(ingested_at AS DATE) AS day, element, count(*) AS lines
FROM records
WHERE ingested_at IS NOT NULL
GROUP BY ALL
