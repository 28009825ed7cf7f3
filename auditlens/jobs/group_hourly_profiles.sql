-- Reference SQL (DuckDB) for the group_hourly_profiles query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
win AS (SELECT *, ('{' || array_to_string(list_transform(groups, lambda e: CASE WHEN e = '' OR lower(e) = 'null' OR regexp_matches(e, '[ \t\n\x0B\f\r,{}"\\]') THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"' ELSE e END), ',') || '}') AS t FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00'),
names AS (SELECT DISTINCT unnest(groups) AS name FROM win),
hc AS (
  SELECT n.name, CASE WHEN dayofweek(timezone('Europe/London', date_time)) IN (0, 6) THEN 1 ELSE 0 END AS weekend, hour(timezone('Europe/London', date_time)) AS hour, count(*) AS c
  FROM names n JOIN win ON (lower(win.t) LIKE '%' || replace(lower(n.name), '\', '\\') || '%' ESCAPE '\') GROUP BY 1, 2, 3
),
tr AS (SELECT * FROM (VALUES ('weekday', 0, 44), ('weekend', 1, 18)) t(trace, weekend, days)),
grid AS (SELECT n.name, tr.*, h.range AS hour FROM names n, tr, range(24) h)
SELECT g.name, g.trace, CAST(g.hour AS INTEGER) AS hour, CAST(coalesce(hc.c, 0) AS DOUBLE) / g.days AS count
FROM grid g LEFT JOIN hc ON hc.name = g.name AND hc.weekend = g.weekend AND hc.hour = g.hour
UNION ALL
SELECT n.name, 'average', CAST(h.range AS INTEGER), CAST(coalesce((SELECT sum(c) FROM hc WHERE hc.name = n.name AND hc.hour = h.range), 0) AS DOUBLE) / 62
FROM names n, range(24) h
