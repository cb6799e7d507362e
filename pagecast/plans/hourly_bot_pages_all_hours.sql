SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS created_by_bots
FROM first_events WHERE user_is_bot GROUP BY ALL
