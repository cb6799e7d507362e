SELECT DISTINCT domain, uri FROM page_events
