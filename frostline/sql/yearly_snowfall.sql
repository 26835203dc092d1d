SELECT year, CAST(sum(value) // count(*) AS BIGINT) AS value FROM monthly WHERE element = 'SNOW' GROUP BY year
