WITH ranked AS (
  SELECT report_time, report_id, user_id, user_text, uri, page_title,
         CASE WHEN user_is_bot THEN 'True' ELSE 'False' END AS user_is_bot, domain,
         row_number() OVER (PARTITION BY report_time, report_id
                            ORDER BY ingest_ts DESC, "partition" DESC, seq DESC) AS rn
  FROM page_events)
SELECT report_time, report_id, user_id, user_text, uri, page_title, user_is_bot, domain
FROM ranked WHERE rn = 1
