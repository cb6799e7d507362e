SELECT domain, count(DISTINCT uri) AS pages FROM page_events GROUP BY domain
