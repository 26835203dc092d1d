SELECT year, value FROM scope_reports WHERE element = 'tmax' AND scope = 'co'
