WITH cand AS (
  SELECT line_id, conn_id,
         CASE WHEN json_valid(substr(value, 6)) THEN
           CASE WHEN json_type(substr(value, 6)) = 'OBJECT' THEN substr(value, 6) END
         END AS pay
  FROM feed_lines WHERE starts_with(value, 'data:')
), ids AS (
  SELECT line_id, conn_id, json_extract_string(pay, '$.meta.id') AS event_id
  FROM cand WHERE pay IS NOT NULL AND json_type(pay, '$.meta.id') = 'VARCHAR')
SELECT event_id, count(*) AS copies, count(DISTINCT conn_id) AS connections,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM ids GROUP BY event_id HAVING count(*) >= 2
