-- Valid deliveries (page_events) and first deliveries (first_events) of the
-- raw page_create_log view.  A value must be one JSON string holding a line
-- that starts with 'data:'; the rest must be a JSON object with the required
-- fields, text fields as JSON strings, page_id an integer, user_is_bot a boolean and meta.dt exactly
-- yyyy-MM-ddTHH:mm:ssZ.  Times are naive UTC.
WITH _msg AS (
  SELECT "partition" AS part, "offset" AS seq,
         timezone('UTC', "timestamp") AS ingest_ts, decode(value) AS raw
  FROM page_create_log
), _line AS (
  SELECT part, seq, ingest_ts,
         CASE WHEN json_valid(raw) THEN
           CASE WHEN json_type(raw) = 'VARCHAR' THEN json_extract_string(raw, '$') END
         END AS line
  FROM _msg
), _pay AS (
  SELECT *,
         CASE WHEN starts_with(line, 'data:') THEN
           CASE WHEN json_valid(substr(line, 6)) THEN
             CASE WHEN json_type(substr(line, 6)) = 'OBJECT' THEN substr(line, 6) END
           END
         END AS pay
  FROM _line
), _fields AS (
  SELECT part, seq, ingest_ts, line, pay,
         CASE WHEN json_type(pay, '$.meta.id') = 'VARCHAR'
              THEN json_extract_string(pay, '$.meta.id') END AS report_id,
         CASE WHEN json_type(pay, '$.meta.dt') = 'VARCHAR'
              THEN json_extract_string(pay, '$.meta.dt') END AS dt,
         CASE WHEN json_type(pay, '$.meta.domain') = 'VARCHAR'
              THEN json_extract_string(pay, '$.meta.domain') END AS domain,
         CASE WHEN json_type(pay, '$.meta.uri') = 'VARCHAR'
              THEN json_extract_string(pay, '$.meta.uri') END AS uri,
         json_extract_string(pay, '$.performer.user_id') AS user_id_raw,
         CASE WHEN json_type(pay, '$.performer.user_text') = 'VARCHAR'
              THEN json_extract_string(pay, '$.performer.user_text') END AS user_text_raw,
         json_type(pay, '$.performer.user_is_bot') AS bot_type,
         json_extract_string(pay, '$.performer.user_is_bot') AS bot_raw,
         json_type(pay, '$.page_id') AS page_id_type,
         json_extract_string(pay, '$.page_id') AS page_id_raw,
         CASE WHEN json_type(pay, '$.page_title') = 'VARCHAR'
              THEN json_extract_string(pay, '$.page_title') END AS page_title_raw
  FROM _pay
), _checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ') END AS event_ts
  FROM _fields
), _valid AS (
  SELECT *,
         pay IS NOT NULL AND report_id IS NOT NULL AND dt IS NOT NULL
           AND domain IS NOT NULL AND uri IS NOT NULL AND user_text_raw IS NOT NULL
           AND coalesce(bot_type = 'BOOLEAN', false)
           AND coalesce(page_id_type IN ('UBIGINT', 'BIGINT'), false)
           AND page_title_raw IS NOT NULL AND event_ts IS NOT NULL AS is_valid
  FROM _checked
), page_events AS (
  SELECT report_id, domain, uri, page_id_raw AS page_id,
         replace(page_title_raw, '''', '') AS page_title,
         coalesce(user_id_raw, '0') AS user_id,
         replace(user_text_raw, '''', '') AS user_text,
         bot_raw = 'true' AS user_is_bot,
         event_ts, date_trunc('minute', event_ts) AS created_at,
         ingest_ts, date_trunc('minute', ingest_ts) AS report_time,
         part AS "partition", seq, CAST(event_ts AS DATE) AS event_date
  FROM _valid WHERE is_valid
), first_events AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id
                                 ORDER BY ingest_ts, "partition", seq) AS _rn
    FROM page_events) WHERE _rn = 1
)
