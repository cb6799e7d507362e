WITH req AS (
  SELECT request_id, any_value(requested_at) AS requested_at, any_value(path) AS path,
         any_value(client_addr) AS client_addr, any_value(method) AS method
  FROM lookup_requests GROUP BY request_id
), routed AS (
  SELECT *,
         CASE WHEN path = '/all_domains' THEN 'all_domains'
              WHEN starts_with(path, '/user_pages&user_id=') THEN 'user_pages'
              WHEN starts_with(path, '/domain_articles&domain=') THEN 'domain_articles'
              WHEN starts_with(path, '/page&page_id=') THEN 'page'
              WHEN regexp_matches(path, '^/all_pages&from=([^&]*)&to=([^&]*)$') THEN 'all_pages'
              WHEN path IN ('/a1', '/a2', '/a3') THEN substr(path, 2, 2)
              ELSE 'unknown' END AS route
  FROM req)
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour_start, route,
       count(*) AS requests, count(DISTINCT client_addr) AS clients,
       count(*) FILTER (WHERE method = 'HEAD') AS head_requests
FROM routed GROUP BY ALL
