SELECT file_name, line_no, ingested_at, station_id, year, month, element,
    list_transform(range(31), lambda i: CAST(trim(substring(line, 22 + 8 * i, 5), ' ') AS INTEGER)) AS day_values,
    list_transform(range(31), lambda i: substring(line, 27 + 8 * i, 1)) AS mflags,
    list_transform(range(31), lambda i: substring(line, 28 + 8 * i, 1)) AS qflags,
    list_transform(range(31), lambda i: substring(line, 29 + 8 * i, 1)) AS sflags
FROM records
