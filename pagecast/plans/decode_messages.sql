SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       CASE WHEN json_valid(decode(value)) THEN
         CASE WHEN json_type(decode(value)) = 'VARCHAR' THEN json_extract_string(decode(value), '$') END
       END AS line
FROM page_create_log
