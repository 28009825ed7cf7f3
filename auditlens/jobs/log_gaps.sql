-- Reference SQL (DuckDB) for the log_gaps query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri, operation, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), counts AS (
  SELECT CAST(date_time AS DATE) AS date, count(*) AS n FROM ev WHERE date_time < TIMESTAMP '2024-12-20' GROUP BY 1
), days AS (
  SELECT d.date, coalesce(n, 0) AS n
  FROM (SELECT CAST(unnest(generate_series(min(date), DATE '2024-12-19', INTERVAL 1 DAY)) AS DATE) AS date FROM counts) d
  LEFT JOIN counts USING (date)
), usual AS (
  SELECT a.date, a.n, median(b.n) AS expected
  FROM days a JOIN days b ON abs(a.date - b.date) IN (7, 14, 21, 28) GROUP BY a.date, a.n
), low AS (
  SELECT *, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS run FROM usual WHERE n < expected / 2
)
SELECT min(date) AS first_date, max(date) AS last_date, CAST(sum(n) AS BIGINT) AS searches, sum(expected) AS expected
FROM low GROUP BY run
