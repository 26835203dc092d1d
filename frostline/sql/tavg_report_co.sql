SELECT year, value FROM scope_reports WHERE element = 'tavg' AND scope = 'co'
