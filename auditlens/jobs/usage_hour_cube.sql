-- Reference SQL (DuckDB) for the usage_hour_cube query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', date_time))) AS hour_start, dataset, client, groups, count(*) AS count FROM ev GROUP BY 1, 2, 3, 4
