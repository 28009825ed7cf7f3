-- Reference SQL (DuckDB) for the account_sessions query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, uri, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), gaps AS (
  SELECT *, CASE WHEN date_time - lag(date_time) OVER o <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM ev WINDOW o AS (PARTITION BY username ORDER BY date_time, id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY date_time, id ROWS UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT username, min(date_time) AS session_start, max(date_time) AS session_end,
       count(*) AS searches, count(DISTINCT dataset) AS datasets
FROM numbered GROUP BY username, session
