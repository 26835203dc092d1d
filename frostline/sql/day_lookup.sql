SELECT r.file_name, r.line_no, q.day,
    coalesce(d.value, -9999) AS value, coalesce(d.mflag, chr(0)) AS mflag, coalesce(d.qflag, chr(0)) AS qflag, coalesce(d.sflag, chr(0)) AS sflag
FROM records r
CROSS JOIN (VALUES (0), (1), (29), (31), (32)) q(day)
LEFT JOIN record_days d ON d.rid = r.rid AND d.day = q.day
