SELECT element, year, CAST(count(DISTINCT station_id) AS DOUBLE) AS stations FROM records WHERE element IN ('SNOW', 'TAVG') GROUP BY element, year
