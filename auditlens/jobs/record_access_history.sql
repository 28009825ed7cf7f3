-- Reference SQL (DuckDB) for the record_access_history query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, uri, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), opened AS (
  SELECT *, regexp_extract(uri, '^/details/([^/?&#]+)', 1) AS record FROM ev WHERE starts_with(uri, '/details/')
), accounts AS (
  SELECT dataset, record, count(DISTINCT username) AS record_accounts FROM opened GROUP BY ALL
)
SELECT o.dataset, o.record, username, count(*) AS lookups, min(date_time) AS first_opened,
       max(date_time) AS last_opened, record_accounts
FROM opened o JOIN accounts a ON a.dataset = o.dataset AND a.record = o.record
WHERE o.record <> '' GROUP BY o.dataset, o.record, username, record_accounts
