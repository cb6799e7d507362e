SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages
FROM first_events GROUP BY ALL
