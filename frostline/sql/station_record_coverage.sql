SELECT station_id, element, count(DISTINCT rid) AS records, min(year) AS first_year, max(year) AS last_year,
    count(*) FILTER (WHERE value <> -9999) AS days_present,
    count(*) FILTER (WHERE value <> -9999 AND qflag IN (' ', chr(0))) AS days_passed
FROM record_days GROUP BY station_id, element
