WITH req AS (
  SELECT DISTINCT request_id, url_decode(replace(substr(path, 25), '+', '%2B')) AS param
  FROM lookup_requests WHERE starts_with(path, '/domain_articles&domain=')
), counts AS (SELECT domain, count(DISTINCT uri) AS pages FROM page_events GROUP BY domain)
SELECT r.request_id, r.param AS domain, coalesce(c.pages, 0) AS pages
FROM req r LEFT JOIN counts c ON c.domain = r.param
