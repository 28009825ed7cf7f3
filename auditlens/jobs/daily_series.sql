-- Reference SQL (DuckDB) for the daily_series query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
du AS (SELECT CAST(timezone('UTC', date_time) AS DATE) AS date, dataset, count(*) AS count FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00' GROUP BY 1, 2),
pts AS (SELECT dataset, list({'date': epoch_ms(CAST(date AS TIMESTAMP)), 'usage': count} ORDER BY date) AS points FROM du GROUP BY dataset)
SELECT c.dataset AS name, c.display_order AS position,
       coalesce(p.points, CAST([] AS STRUCT(date BIGINT, usage BIGINT)[])) AS points
FROM dataset_catalog c LEFT JOIN pts p ON p.dataset = c.dataset WHERE c.in_daily_series
