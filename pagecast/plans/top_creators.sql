WITH span AS (
  SELECT * FROM first_events
  WHERE created_at >= TIMESTAMP '2024-05-07 01:00:00' AND created_at < TIMESTAMP '2024-05-07 07:00:00'
), counts AS (
  SELECT user_id, user_text, count(*) AS pages_created,
         list_sort(list(page_title)) AS page_titles
  FROM span GROUP BY user_id, user_text
)
SELECT CAST(row_number() OVER (ORDER BY pages_created DESC, user_id, user_text) AS INTEGER) AS rank,
       user_id, user_text, pages_created, page_titles
FROM counts
QUALIFY rank <= 20
