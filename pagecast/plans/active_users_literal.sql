WITH ranked AS (
  SELECT created_at, user_id, user_text,
         row_number() OVER (PARTITION BY created_at, user_id
                            ORDER BY ingest_ts DESC, "partition" DESC, seq DESC) AS rn
  FROM page_events)
SELECT created_at, user_id, user_text, CAST(1 AS BIGINT) AS pages FROM ranked
WHERE rn = 1 AND created_at BETWEEN TIMESTAMP '2024-05-07 03:00:00' AND TIMESTAMP '2024-05-07 05:00:00'
ORDER BY created_at, user_id
