SELECT request_id, element, scope,
    coalesce(element IN ('snow', 'tavg') AND scope IN ('co', 'fr', 'rm', 'gp', 'fc') AND out_path IS NOT NULL, false) AS accepted
FROM (SELECT request_id, out_path, regexp_replace(regexp_replace(lower(element), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS element, regexp_replace(regexp_replace(lower(scope), '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS scope FROM report_requests)
