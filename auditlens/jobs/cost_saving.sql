-- Reference SQL (DuckDB) for the cost_saving query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT count(*) AS searches, CAST(floor(count(*) * (CAST(0.55 AS DOUBLE) * CAST(1.81 AS DOUBLE)) + 0.5) AS BIGINT) AS cost_saving FROM ev
