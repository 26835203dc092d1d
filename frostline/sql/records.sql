-- Shared views over the archive tables.
WITH checked AS (
    SELECT file_name, line_no, ingested_at, line,
        CASE
            WHEN coalesce(length(line), 0) < 269 THEN 'short'
            WHEN NOT regexp_full_match(substring(line, 12, 4), ' *-?[0-9]+ *') THEN 'bad_year'
            WHEN NOT list_bool_and(list_transform(range(31), lambda i: regexp_full_match(substring(line, 22 + 8 * i, 5), ' *-?[0-9]+ *'))) THEN 'bad_value'
        END AS reason
    FROM dly_lines
),
records AS (
    SELECT row_number() OVER () AS rid, file_name, line_no, ingested_at, line,
        substring(line, 1, 11) AS station_id,
        CAST(trim(substring(line, 12, 4), ' ') AS INTEGER) AS year,
        substring(line, 16, 2) AS month,
        substring(line, 18, 4) AS element
    FROM checked
    WHERE reason IS NULL
),
record_days AS (
    SELECT r.rid, r.file_name, r.line_no, r.ingested_at, r.station_id, r.year, r.month, r.element,
        d.i + 1 AS day,
        CAST(trim(substring(r.line, 22 + 8 * d.i, 5), ' ') AS INTEGER) AS value,
        substring(r.line, 27 + 8 * d.i, 1) AS mflag,
        substring(r.line, 28 + 8 * d.i, 1) AS qflag,
        substring(r.line, 29 + 8 * d.i, 1) AS sflag
    FROM records r CROSS JOIN range(31) d(i)
),
monthly_parts AS (
    SELECT rid, any_value(file_name) AS file_name, any_value(line_no) AS line_no, any_value(ingested_at) AS ingested_at,
        any_value(station_id) AS station_id, any_value(year) AS year, any_value(month) AS month, any_value(element) AS element,
        coalesce(sum(value) FILTER (WHERE qflag IN (' ', chr(0)) AND value > 0), 0) AS snow_total,
        coalesce(sum(value) FILTER (WHERE qflag IN (' ', chr(0)) AND value > -9999), 0) AS temp_total,
        count(*) FILTER (WHERE qflag IN (' ', chr(0)) AND value > -9999) AS temp_days,
        count(*) FILTER (WHERE qflag IN (' ', chr(0)) AND value > 0) AS snow_days
    FROM record_days
    WHERE element IN ('SNOW', 'TAVG', 'TMIN', 'TMAX')
    GROUP BY rid
),
monthly AS (
    SELECT *,
        CAST(CASE WHEN element = 'SNOW' THEN snow_total
                  WHEN temp_days = 0 THEN 0
                  ELSE temp_total // temp_days END AS BIGINT) AS value,
        CASE WHEN element = 'SNOW' THEN snow_days ELSE temp_days END AS usable
    FROM monthly_parts
),
catalog AS (
    SELECT substring(line, 1, 11) AS station_id,
        CAST(trim(substring(line, 13, 8), ' ') AS DOUBLE) AS latitude,
        CAST(trim(substring(line, 22, 9), ' ') AS DOUBLE) AS longitude,
        trim(substring(line, 39, 2), ' ') AS state
    FROM station_lines
),
scope_members AS (
    SELECT DISTINCT station_id, scope FROM (
        SELECT station_id, 'co' AS scope FROM catalog WHERE state = 'CO'
        UNION ALL SELECT station_id, 'fr' FROM catalog
            WHERE latitude > 38.644019 AND latitude < 40.671869 AND longitude > -105.445208 AND longitude < -104.729490
        UNION ALL SELECT station_id, 'rm' FROM catalog
            WHERE latitude > 39.119314 AND latitude < 40.705538 AND longitude > -106.919242 AND longitude < -105.473954
        UNION ALL SELECT station_id, 'gp' FROM catalog
            WHERE latitude > 36.994665 AND latitude < 40.991869 AND longitude > -105.232388 AND longitude < -102.047930
        UNION ALL SELECT station_id, 'fc' FROM catalog
            WHERE latitude > 40.471282 AND latitude < 40.621286 AND longitude > -105.155840 AND longitude < -104.974364
    )
),
scope_reports AS (
    SELECT lower(m.element) AS element, s.scope, m.year, CAST(sum(m.value) // count(*) AS BIGINT) AS value, count(*) AS records
    FROM monthly m JOIN scope_members s ON m.station_id = s.station_id
    GROUP BY ALL
),
latest_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, year, month, element
        ORDER BY ingested_at DESC NULLS LAST, file_name DESC, line_no DESC) AS version_rank
    FROM records
)
