, requests AS (
    SELECT request_id, requested_at, regexp_replace(regexp_replace(out_path, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS out_path,
        regexp_replace(regexp_replace(lower(element), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS element,
        regexp_replace(regexp_replace(lower(scope), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS scope
    FROM report_requests
), accepted AS (
    SELECT *, row_number() OVER (PARTITION BY out_path, element, scope ORDER BY requested_at, request_id) AS turn
    FROM requests
    WHERE element IN ('snow', 'tavg') AND scope IN ('co', 'fr', 'rm', 'gp', 'fc') AND out_path IS NOT NULL
)
SELECT request_id, element, scope, CASE WHEN turn = 1 THEN 'written' ELSE 'refused' END AS status,
    (SELECT count(*) FROM scope_reports r WHERE r.element = a.element AND r.scope = a.scope) AS lines
FROM accepted a
