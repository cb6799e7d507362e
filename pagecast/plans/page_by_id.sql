SELECT DISTINCT page_id, uri FROM page_events WHERE page_id = '200001' ORDER BY uri
