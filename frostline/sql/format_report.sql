SELECT CAST(year AS VARCHAR) || ',' || CAST(value AS VARCHAR) AS line FROM scope_reports WHERE element = 'snow' AND scope = 'co'
