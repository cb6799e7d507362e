WITH reasons AS (
  SELECT date_trunc('hour', ingest_ts) AS hour_start,
         CASE WHEN line IS NULL THEN 'not_string'
              WHEN NOT starts_with(line, 'data:') THEN 'not_data'
              WHEN pay IS NULL THEN 'not_json'
              WHEN NOT (report_id IS NOT NULL AND dt IS NOT NULL AND domain IS NOT NULL
                        AND uri IS NOT NULL AND user_text_raw IS NOT NULL
                        AND coalesce(bot_type = 'BOOLEAN', false)
                        AND coalesce(page_id_type IN ('UBIGINT', 'BIGINT'), false)
                        AND page_title_raw IS NOT NULL) THEN 'missing_field'
              ELSE 'bad_dt' END AS reason
  FROM _valid WHERE NOT is_valid)
SELECT hour_start, reason, count(*) AS messages FROM reasons GROUP BY ALL
