SELECT user_id, user_text, count(*) AS pages FROM first_events
WHERE created_at BETWEEN TIMESTAMP '2024-05-07 03:00:00' AND TIMESTAMP '2024-05-07 05:00:00'
GROUP BY user_id, user_text
