WITH lines AS (
  SELECT conn_id, timezone('UTC', captured_at) AS captured_at, value,
         split_part(value, ':', 1) = 'data' AS is_data
  FROM feed_lines
), checked AS (
  SELECT *,
         CASE WHEN starts_with(value, 'data:') THEN
           CASE WHEN json_valid(substr(value, 6)) THEN
             CASE WHEN json_type(substr(value, 6)) = 'OBJECT' THEN substr(value, 6) END
           END
         END AS pay
  FROM lines
), ok AS (
  SELECT *,
         pay IS NOT NULL
         AND json_extract_string(pay, '$.meta.id') IS NOT NULL
         AND json_extract_string(pay, '$.meta.domain') IS NOT NULL
         AND json_extract_string(pay, '$.meta.uri') IS NOT NULL
         AND json_extract_string(pay, '$.performer.user_text') IS NOT NULL
         AND coalesce(json_type(pay, '$.performer.user_is_bot') = 'BOOLEAN', false)
         AND coalesce(json_type(pay, '$.page_id') IN ('UBIGINT', 'BIGINT'), false)
         AND json_extract_string(pay, '$.page_title') IS NOT NULL
         AND coalesce(regexp_full_match(json_extract_string(pay, '$.meta.dt'),
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'), false)
         AND try_strptime(json_extract_string(pay, '$.meta.dt'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
         AS valid
  FROM checked)
SELECT conn_id, count(*) AS lines, min(captured_at) AS first_captured_at,
       max(captured_at) AS last_captured_at, count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE is_data AND NOT valid) AS bad_data_lines
FROM ok GROUP BY conn_id
