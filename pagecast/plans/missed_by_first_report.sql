SELECT date_trunc('hour', created_at) AS hour_start, domain, count(*) AS pages,
       count(*) FILTER (WHERE ingest_ts >= date_trunc('hour', created_at) + INTERVAL 2 HOUR) AS missed
FROM first_events GROUP BY ALL
