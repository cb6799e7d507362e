SELECT page_id, list_sort(list(DISTINCT domain)) AS domains, count(DISTINCT uri) AS uris
FROM page_events GROUP BY page_id HAVING count(DISTINCT domain) >= 2
