, both_reports AS (
    SELECT a.scope, a.value AS snow, b.value AS tavg
    FROM scope_reports a JOIN scope_reports b ON a.scope = b.scope AND a.year = b.year AND a.element = 'snow' AND b.element = 'tavg'
)
SELECT s.scope, count(r.snow) AS years,
    CASE WHEN min(r.snow) < max(r.snow) AND min(r.tavg) < max(r.tavg) THEN corr(r.snow, r.tavg) END AS correlation,
    CASE WHEN min(r.tavg) < max(r.tavg) THEN regr_slope(r.snow, r.tavg) END AS slope
FROM (VALUES ('co'), ('fr'), ('rm'), ('gp'), ('fc')) s(scope) LEFT JOIN both_reports r ON r.scope = s.scope
GROUP BY s.scope
