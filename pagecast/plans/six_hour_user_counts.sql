WITH fanned AS (
  SELECT date_trunc('hour', event_ts) - INTERVAL (k) HOUR AS window_start, user_id, user_text
  FROM first_events, range(0, 6) AS t(k))
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, user_id, user_text,
       count(*) AS pages
FROM fanned GROUP BY ALL
