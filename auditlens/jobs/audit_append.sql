-- Reference SQL (DuckDB) for the audit_append query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT id, date_time, username, client, uri, groups, operation, dataset, CAST(timezone('UTC', date_time) AS DATE) AS event_date FROM ev
