WITH fanned AS (
  SELECT date_trunc('hour', created_at) + INTERVAL (k) HOUR AS as_of, user_id, user_text
  FROM first_events, range(2, 8) AS t(k)
), counts AS (
  SELECT as_of, user_id, user_text, count(*) AS pages_created FROM fanned GROUP BY ALL)
SELECT as_of,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY pages_created DESC, user_id, user_text) AS INTEGER) AS rank,
       user_id, user_text, pages_created
FROM counts QUALIFY rank <= 20
