SELECT any_value(file_name) AS file_name, any_value(line_no) AS line_no,
    any_value(station_id) || ' ' || CAST(any_value(year) AS VARCHAR) || '/' || any_value(month) || ' ' || any_value(element) || ': '
    || string_agg(CAST(value AS VARCHAR) || '-' || mflag || '-' || qflag || sflag, '' ORDER BY day) AS text
FROM record_days GROUP BY rid
