-- Reference SQL (DuckDB) for the account_activity_scores query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, uri, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), daily AS (
  SELECT username, CAST(timezone('UTC', date_time) AS DATE) AS date, count(*) AS searches FROM ev GROUP BY ALL
), baseline AS (
  SELECT d.username, d.date, d.searches, coalesce(p.searches, 0) AS earlier
  FROM (SELECT *, unnest(range(1, 29)) AS back FROM daily) d
  LEFT JOIN daily p ON p.username = d.username AND p.date = d.date - CAST(d.back AS INTEGER)
)
SELECT username, date, searches, avg(earlier) AS usual, stddev_pop(earlier) AS spread,
       CASE WHEN min(earlier) < max(earlier) THEN (searches - avg(earlier)) / stddev_pop(earlier) END AS score
FROM baseline GROUP BY username, date, searches
