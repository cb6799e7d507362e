WITH keys AS (
  SELECT user_id IN ('3301876', '902113', '2810044') AS erased, unnest([
           {'t': 'domains', 'a': domain, 'b': uri},
           {'t': 'user_pages', 'a': user_id, 'b': uri},
           {'t': 'page_ids', 'a': page_id, 'b': uri},
           {'t': 'users', 'a': strftime(created_at, '%Y-%m-%d %H:%M:%S'), 'b': user_id},
           {'t': 'reports', 'a': strftime(report_time, '%Y-%m-%d %H:%M:%S'), 'b': report_id}]) AS k
  FROM page_events)
SELECT k.t AS table_name, k.a AS key_1, k.b AS key_2 FROM keys GROUP BY k HAVING bool_and(erased)
