SELECT year, count(*) AS records, CAST(quantile_disc(value, 0.5) AS BIGINT) AS median FROM monthly WHERE element = 'SNOW' GROUP BY year
