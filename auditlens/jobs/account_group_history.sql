-- Reference SQL (DuckDB) for the account_group_history query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, uri, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), sets AS (
  SELECT id, username, date_time, list_sort(list_distinct(groups)) AS groups FROM ev
), changes AS (
  SELECT *, CASE WHEN groups = lag(groups) OVER o THEN 0 ELSE 1 END AS starts
  FROM sets WINDOW o AS (PARTITION BY username ORDER BY date_time, id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY username ORDER BY date_time, id ROWS UNBOUNDED PRECEDING) AS period FROM changes
), periods AS (
  SELECT username, CAST(period AS INTEGER) AS period, min(date_time) AS valid_from, any_value(groups) AS groups, count(*) AS searches
  FROM numbered GROUP BY username, period
)
SELECT username, period, valid_from,
       lead(valid_from) OVER (PARTITION BY username ORDER BY period) AS valid_to, groups, searches
FROM periods
