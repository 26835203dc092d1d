SELECT h.year, h.value AS tmax, l.value AS tmin, h.value - l.value AS spread
FROM scope_reports h JOIN scope_reports l ON h.year = l.year
WHERE h.element = 'tmax' AND h.scope = 'co' AND l.element = 'tmin' AND l.scope = 'co'
