WITH per_name AS (
  SELECT user_id, user_text, min(event_ts) AS since, count(*) AS n
  FROM first_events WHERE user_id <> '0' GROUP BY user_id, user_text)
SELECT user_id, list(user_text ORDER BY since, user_text) AS names, sum(n) AS events
FROM per_name GROUP BY user_id HAVING count(*) >= 2
