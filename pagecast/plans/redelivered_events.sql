SELECT report_id, count(*) AS deliveries, min(ingest_ts) AS first_ingest_ts,
       max(ingest_ts) AS last_ingest_ts, count(DISTINCT report_time) AS arrival_minutes
FROM page_events GROUP BY report_id HAVING count(*) >= 2
