SELECT year, CAST(sum(value) AS BIGINT) AS total, count(*) AS n_months FROM monthly WHERE element = 'SNOW' GROUP BY year
