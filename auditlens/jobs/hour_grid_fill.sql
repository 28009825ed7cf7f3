-- Reference SQL (DuckDB) for the hour_grid_fill query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
hc AS (
  SELECT CAST(CASE WHEN dayofweek(timezone('Europe/London', date_time)) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS weekend,
         CAST(hour(timezone('Europe/London', date_time)) AS INTEGER) AS hour, count(*) AS count
  FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00' AND client = 'web-ui' GROUP BY 1, 2
),
tr AS (SELECT * FROM (VALUES ('weekday', 0, 44, 1), ('weekend', 1, 18, 2)) t(trace, weekend, days, position)),
grid AS (SELECT tr.*, CAST(h.range AS INTEGER) AS hour FROM tr, range(24) h)
SELECT g.trace, g.hour, CAST(coalesce(hc.count, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN hc ON hc.weekend = g.weekend AND hc.hour = g.hour
