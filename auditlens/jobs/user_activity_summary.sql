-- Reference SQL (DuckDB) for the user_activity_summary query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
)
SELECT username, count(*) AS searches, min(date_time) AS first_seen, max(date_time) AS last_seen,
       count(DISTINCT CAST(timezone('UTC', date_time) AS DATE)) AS active_days, count(DISTINCT dataset) AS datasets
FROM ev GROUP BY username
