SELECT DISTINCT user_id, uri FROM page_events
