-- Reference SQL (DuckDB) for the duplicate_audit_ids query, over views named after the tables.
SELECT id, count(*) AS copies,
  count(DISTINCT to_json({'t': date_time, 'u': username, 'c': client, 'r': uri, 'g': groups, 'o': operation, 'd': dataset})) = 1 AS identical
FROM audit_log GROUP BY id HAVING count(*) > 1
