-- Reference SQL (DuckDB) for the group_daily_usage query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
g AS (SELECT CAST(timezone('UTC', date_time) AS DATE) AS date, unnest(groups) AS name, dataset FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00'),
parts AS (
  SELECT date, name, dataset, count(*) AS c FROM g GROUP BY 1, 2, 3
  UNION ALL
  SELECT CAST(timezone('UTC', date_time) AS DATE), 'No group', dataset, count(*) FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00' AND len(groups) = 0 GROUP BY 1, 3
)
SELECT date, name, dataset, CAST(sum(c) AS BIGINT) AS count FROM parts GROUP BY 1, 2, 3
