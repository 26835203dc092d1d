SELECT s.scope, count(r.year) AS years, regr_slope(r.value, r.year) AS slope
FROM (VALUES ('co'), ('fr'), ('rm'), ('gp'), ('fc')) s(scope)
LEFT JOIN scope_reports r ON r.scope = s.scope AND r.element = 'tavg'
GROUP BY s.scope
