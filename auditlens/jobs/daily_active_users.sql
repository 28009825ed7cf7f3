-- Reference SQL (DuckDB) for the daily_active_users query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT CAST(timezone('UTC', date_time) AS DATE) AS date, count(DISTINCT username) AS users, count(*) AS searches FROM ev GROUP BY 1
