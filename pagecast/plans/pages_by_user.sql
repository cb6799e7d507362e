SELECT DISTINCT uri FROM page_events WHERE user_id = '5550001' ORDER BY uri
