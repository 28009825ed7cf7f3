-- Reference SQL (DuckDB) for the groups_text query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT id, ('{' || array_to_string(list_transform(groups, lambda e: CASE WHEN e = '' OR lower(e) = 'null' OR regexp_matches(e, '[ \t\n\x0B\f\r,{}"\\]') THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"' ELSE e END), ',') || '}') AS groups_text FROM ev
