SELECT year, value FROM scope_reports WHERE element = 'tmin' AND scope = 'co'
