SELECT user_text, count(*) AS pages, count(DISTINCT domain) AS domains,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM first_events WHERE user_id = '0' GROUP BY user_text
