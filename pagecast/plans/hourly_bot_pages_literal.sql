WITH ranked AS (
  SELECT report_time, report_id, domain,
         CASE WHEN user_is_bot THEN 'True' ELSE 'False' END AS user_is_bot,
         row_number() OVER (PARTITION BY report_time, report_id
                            ORDER BY ingest_ts DESC, "partition" DESC, seq DESC) AS rn
  FROM page_events), reports AS (SELECT * FROM ranked WHERE rn = 1)
SELECT CAST(date_diff('hour', report_time, TIMESTAMP '2024-05-07 08:00:00') - 1 AS INTEGER) AS slot,
       strftime(report_time, '%Y-%m-%d %H:%M:%S') AS time_start,
       strftime(report_time + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS time_end,
       domain, count(*) AS created_by_bots
FROM reports
WHERE user_is_bot = 'True'
  AND report_time IN (TIMESTAMP '2024-05-07 06:00:00', TIMESTAMP '2024-05-07 05:00:00',
                      TIMESTAMP '2024-05-07 04:00:00', TIMESTAMP '2024-05-07 03:00:00',
                      TIMESTAMP '2024-05-07 02:00:00', TIMESTAMP '2024-05-07 01:00:00')
GROUP BY ALL
