-- Reference SQL (DuckDB) for the group_id query, over views named after the tables.
WITH names AS (SELECT DISTINCT unnest(groups) AS name FROM audit_log)
SELECT name, regexp_replace(regexp_replace(name, '^(/Team |/[A-Za-z0-9_]+ - )', ''), '[^A-Za-z0-9_]', '', 'g') AS id FROM names WHERE name IS NOT NULL
