SELECT domain, uri, count(*) AS creations, list_sort(list(DISTINCT page_id)) AS page_ids,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM first_events GROUP BY domain, uri HAVING count(*) >= 2
