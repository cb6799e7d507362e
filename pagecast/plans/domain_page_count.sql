SELECT count(DISTINCT uri) AS pages FROM page_events WHERE domain = 'www.data.example.org'
