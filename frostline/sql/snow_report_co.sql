SELECT year, value FROM scope_reports WHERE element = 'snow' AND scope = 'co'
