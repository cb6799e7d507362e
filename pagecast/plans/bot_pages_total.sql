SELECT '2024-05-07 01:00:00' AS time_start, '2024-05-07 07:00:00' AS time_end, domain,
       count(*) AS created_by_bots
FROM first_events
WHERE user_is_bot AND created_at >= TIMESTAMP '2024-05-07 01:00:00'
  AND created_at < TIMESTAMP '2024-05-07 07:00:00'
GROUP BY domain
