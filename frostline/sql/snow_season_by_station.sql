, seasons AS (
    SELECT rid, station_id, year, CAST(month AS INTEGER) AS m FROM latest_ranked
    WHERE version_rank = 1 AND element = 'SNOW' AND year BETWEEN 1 AND 9999 AND regexp_full_match(month, '0[1-9]|1[0-2]')
), snow AS (
    SELECT s.station_id, s.year - CASE WHEN s.m < 7 THEN 1 ELSE 0 END AS winter, s.rid,
        CASE WHEN d.qflag IN (' ', chr(0)) AND d.value > 0 AND d.day <= day(last_day(make_date(s.year, s.m, 1)))
            THEN make_date(s.year, s.m, 1) + CAST(d.day - 1 AS INTEGER) END AS snow_day, d.value
    FROM seasons s JOIN record_days d ON s.rid = d.rid
)
SELECT station_id, CAST(winter AS INTEGER) AS winter, min(snow_day) AS first_day, max(snow_day) AS last_day, count(snow_day) AS snow_days,
    CAST(sum(value) FILTER (WHERE snow_day IS NOT NULL) AS BIGINT) AS total, count(DISTINCT rid) AS months
FROM snow GROUP BY ALL HAVING count(snow_day) > 0
