-- Reference SQL (DuckDB) for the cumulative_usage query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
bounds AS (SELECT date_trunc('month', timezone('UTC', min(date_time))) AS lo FROM ev),
axis AS (SELECT unnest(generate_series(lo, TIMESTAMP '2024-12-01 00:00:00', INTERVAL 1 MONTH)) AS m FROM bounds),
mc AS (
  SELECT a.m, count(*) AS count
  FROM axis a JOIN ev ON timezone('UTC', ev.date_time) >= a.m - INTERVAL 1 MONTH AND timezone('UTC', ev.date_time) < a.m
  GROUP BY a.m
)
SELECT timezone('UTC', m) AS month, CAST(sum(count) OVER (ORDER BY m) AS BIGINT) AS count FROM mc
