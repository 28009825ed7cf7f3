-- Reference SQL (DuckDB) for the account_retention query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri, operation, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), own AS (
  SELECT username, CAST(date_trunc('month', date_time) AS DATE) AS month,
         min(CAST(date_trunc('month', date_time) AS DATE)) OVER (PARTITION BY username) AS cohort
  FROM ev
), cohorts AS (
  SELECT cohort, count(DISTINCT username) AS cohort_accounts FROM own GROUP BY cohort
), grid AS (
  SELECT cohort, cohort_accounts, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM own)))) AS months_later
  FROM cohorts
)
SELECT g.cohort, CAST(months_later AS INTEGER) AS months_later, cohort_accounts,
       count(DISTINCT o.username) AS active_accounts, count(o.username) AS searches
FROM grid g LEFT JOIN own o ON o.cohort = g.cohort AND date_diff('month', o.cohort, o.month) = months_later
GROUP BY ALL
