-- Reference SQL (DuckDB) for the group_filtered_totals query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
names AS (SELECT DISTINCT unnest(groups) AS name FROM ev),
texts AS (SELECT ('{' || array_to_string(list_transform(groups, lambda e: CASE WHEN e = '' OR lower(e) = 'null' OR regexp_matches(e, '[ \t\n\x0B\f\r,{}"\\]') THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"' ELSE e END), ',') || '}') AS t FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00')
SELECT n.name, count(t.t) AS searches
FROM names n LEFT JOIN texts t ON (lower(t.t) LIKE '%' || replace(lower(n.name), '\', '\\') || '%' ESCAPE '\')
GROUP BY n.name
