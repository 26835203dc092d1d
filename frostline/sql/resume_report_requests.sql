, requests AS (
    SELECT request_id, out_path, regexp_replace(regexp_replace(lower(element), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS element, regexp_replace(regexp_replace(lower(scope), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS scope FROM report_requests
)
SELECT q.request_id, r.year, r.value
FROM requests q JOIN scope_reports r ON r.element = q.element AND r.scope = q.scope
WHERE q.element IN ('snow', 'tavg') AND q.scope IN ('co', 'fr', 'rm', 'gp', 'fc') AND q.out_path IS NOT NULL
