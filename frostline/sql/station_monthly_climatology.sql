SELECT station_id, element, month, count(*) AS records, CAST(sum(value) // count(*) AS BIGINT) AS value
FROM monthly
WHERE element IN ('SNOW', 'TAVG')
GROUP BY station_id, element, month
