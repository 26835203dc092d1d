SELECT element, scope, year, value FROM scope_reports
