WITH req AS (
  SELECT DISTINCT request_id, url_decode(replace(substr(path, 15), '+', '%2B')) AS param
  FROM lookup_requests WHERE starts_with(path, '/page&page_id=')
), ids AS (SELECT DISTINCT page_id, uri FROM page_events)
SELECT r.request_id, r.param AS page_id, i.uri FROM req r JOIN ids i ON i.page_id = r.param
