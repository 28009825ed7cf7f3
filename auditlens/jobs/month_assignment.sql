-- Reference SQL (DuckDB) for the month_assignment query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT id, timezone('UTC', date_trunc('month', timezone('UTC', date_time)) + INTERVAL 1 MONTH) AS month
FROM ev WHERE date_time < TIMESTAMPTZ '2024-12-01 00:00:00+00'
