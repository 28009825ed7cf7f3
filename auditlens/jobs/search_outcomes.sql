-- Reference SQL (DuckDB) for the search_outcomes query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri, operation, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), ordered AS (
  SELECT *, lead(operation) OVER o AS then_did, lead(date_time) OVER o AS then_at
  FROM ev WHERE operation IN ('search', 'lookup')
  WINDOW o AS (PARTITION BY username, dataset ORDER BY date_time, id)
), queries AS (
  SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, dataset,
         CASE WHEN then_did = 'lookup' AND then_at - date_time <= INTERVAL 30 MINUTE
              THEN epoch_us(then_at) - epoch_us(date_time) END AS waited
  FROM ordered WHERE operation = 'search'
)
SELECT month, dataset, count(*) AS queries, count(waited) AS successes, median(waited) / 1000000 AS median_seconds
FROM queries GROUP BY month, dataset
