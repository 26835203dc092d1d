SELECT count(*) AS lines FROM scope_reports WHERE element = 'snow' AND scope = 'co'
