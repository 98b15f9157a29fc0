WITH span AS (SELECT MIN(cal_date) AS lo, MAX(cal_date) AS hi FROM calendar_days),
days AS (SELECT CAST(d AS DATE) AS cal_date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
counts AS (SELECT cal_date, COUNT(*) AS n FROM calendar_days GROUP BY cal_date)
SELECT d.cal_date, 'missing' AS problem, 0 AS times_listed FROM days d LEFT JOIN counts c USING (cal_date) WHERE c.n IS NULL
UNION ALL
SELECT cal_date, 'duplicate', n FROM counts WHERE n > 1
