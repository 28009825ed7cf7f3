-- Reference SQL (DuckDB) for the combined_filter query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT id, date_time, username, client, uri, groups, operation, dataset FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00' AND (lower(('{' || array_to_string(list_transform(groups, lambda e: CASE WHEN e = '' OR lower(e) = 'null' OR regexp_matches(e, '[ \t\n\x0B\f\r,{}"\\]') THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"' ELSE e END), ',') || '}')) LIKE '%' || replace(lower('pensions'), '\', '\\') || '%' ESCAPE '\') AND NOT (lower(('{' || array_to_string(list_transform(groups, lambda e: CASE WHEN e = '' OR lower(e) = 'null' OR regexp_matches(e, '[ \t\n\x0B\f\r,{}"\\]') THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"' ELSE e END), ',') || '}')) LIKE '%' || replace(lower('appeals'), '\', '\\') || '%' ESCAPE '\')
