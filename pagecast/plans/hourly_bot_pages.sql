WITH cells AS (
  SELECT date_trunc('hour', created_at) AS h, domain, count(*) AS created_by_bots FROM first_events
  WHERE user_is_bot AND created_at >= TIMESTAMP '2024-05-07 01:00:00'
    AND created_at < TIMESTAMP '2024-05-07 07:00:00'
  GROUP BY ALL)
SELECT CAST(date_diff('hour', h, TIMESTAMP '2024-05-07 08:00:00') - 1 AS INTEGER) AS slot,
       strftime(h, '%Y-%m-%d %H:%M:%S') AS time_start,
       strftime(h + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS time_end, domain, created_by_bots
FROM cells
