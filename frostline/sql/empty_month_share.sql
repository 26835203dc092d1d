SELECT element, year, count(*) AS records, count(*) FILTER (WHERE usable = 0) AS empty FROM monthly GROUP BY element, year
