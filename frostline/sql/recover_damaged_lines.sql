, delivered AS (
    SELECT file_name, line_no, ingested_at, reason IS NULL AS sound,
        regexp_replace(CASE WHEN line[1] = chr(65279) THEN line[2:] ELSE line END, '\r$', '') AS rest
    FROM checked
), pieces AS (
    SELECT file_name, line_no, ingested_at, sound, CAST(p AS INTEGER) AS piece, rest[269 * (p - 1) + 1 : 269 * p] AS cut
    FROM delivered, unnest(range(1, CAST(ceil(length(rest) / 269) AS BIGINT) + 1)) AS t(p)
), filled AS (
    SELECT file_name, line_no, ingested_at, sound, piece, cut || repeat(' ', 269 - length(cut)) AS line FROM pieces WHERE length(cut) >= 266
)
SELECT file_name, line_no, ingested_at, piece, line[1:11] AS station_id, CAST(trim(line[12:15], ' ') AS INTEGER) AS year,
    line[16:17] AS month, line[18:21] AS element, line
FROM filled
WHERE NOT (sound AND piece = 1) AND regexp_full_match(line[12:15], ' *-?[0-9]+ *')
    AND list_bool_and(list_transform(range(31), lambda i: regexp_full_match(substring(line, 22 + 8 * i, 5), ' *-?[0-9]+ *')))
