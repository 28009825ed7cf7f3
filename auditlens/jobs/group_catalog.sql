-- Reference SQL (DuckDB) for the group_catalog query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
g AS (SELECT DISTINCT id, unnest(groups) AS name, username, date_time FROM ev)
SELECT name, count(*) AS events, count(DISTINCT username) AS users, min(date_time) AS first_seen, max(date_time) AS last_seen
FROM g GROUP BY name
