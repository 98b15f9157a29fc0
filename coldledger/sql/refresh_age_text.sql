WITH m AS (
  SELECT id, ran_at, FLOOR(epoch_us(TIMESTAMP '2026-07-01 06:00:00' - ran_at) / 60000000.0 + 0.5) AS m FROM refresh_history
), h AS (SELECT *, FLOOR(m / 60.0 + 0.5) AS h FROM m), d AS (SELECT *, FLOOR(h / 24.0 + 0.5) AS d FROM h)
SELECT id, ran_at,
  CASE WHEN m < 1 THEN 'just now'
       WHEN m < 60 THEN CAST(CAST(m AS BIGINT) AS VARCHAR) || ' min ago'
       WHEN h < 24 THEN CAST(CAST(h AS BIGINT) AS VARCHAR) || ' hr ago'
       WHEN d = 1 THEN 'yesterday'
       ELSE CAST(CAST(d AS BIGINT) AS VARCHAR) || ' days ago' END AS age_text
FROM d
