WITH ranked AS (
  SELECT report_time, report_id, user_id, user_text, page_title,
         row_number() OVER (PARTITION BY report_time, report_id
                            ORDER BY ingest_ts DESC, "partition" DESC, seq DESC) AS rn
  FROM page_events
), rows6 AS (
  SELECT * FROM ranked WHERE rn = 1
    AND report_time IN (TIMESTAMP '2024-05-07 06:00:00', TIMESTAMP '2024-05-07 05:00:00',
                        TIMESTAMP '2024-05-07 04:00:00', TIMESTAMP '2024-05-07 03:00:00',
                        TIMESTAMP '2024-05-07 02:00:00', TIMESTAMP '2024-05-07 01:00:00')
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id, user_text) AS INTEGER) AS rank,
         user_id, user_text, count(*) AS pages_created
  FROM rows6 GROUP BY user_id, user_text
  QUALIFY rank <= 20
)
SELECT t.rank, t.user_id, t.user_text, t.pages_created,
       list_sort(list(r.page_title)) AS page_titles
FROM top t JOIN rows6 r ON r.user_id = t.user_id
GROUP BY ALL
