SELECT DISTINCT page_id, uri FROM page_events
