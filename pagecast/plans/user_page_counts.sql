SELECT user_id, count(DISTINCT uri) AS pages FROM page_events GROUP BY user_id
