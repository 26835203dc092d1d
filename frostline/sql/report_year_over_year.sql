SELECT year, value,
    lag(year) OVER (ORDER BY year) AS prev_year,
    lag(value) OVER (ORDER BY year) AS prev_value,
    value - lag(value) OVER (ORDER BY year) AS change
FROM scope_reports WHERE element = 'snow' AND scope = 'co'
