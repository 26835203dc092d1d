SELECT element, qflag, count(*) AS days FROM record_days WHERE value <> -9999 GROUP BY element, qflag
