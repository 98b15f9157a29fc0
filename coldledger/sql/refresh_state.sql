WITH last AS (SELECT ran_at, status FROM refresh_history ORDER BY id DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT l.ran_at, l.status, epoch_us(TIMESTAMP '2026-07-01 06:00:00' - l.ran_at) / 3600000000.0 AS age_hours,
  CASE WHEN l.ran_at IS NULL THEN 'unknown'
       WHEN l.status IS NOT NULL AND l.status <> '' AND l.status <> 'success' THEN 'fail'
       WHEN epoch_us(TIMESTAMP '2026-07-01 06:00:00' - l.ran_at) / 3600000000.0 > 30 THEN 'stale'
       ELSE 'ok' END AS state
FROM one LEFT JOIN last l ON TRUE
