-- Reference SQL (DuckDB) for the usage_drivers query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri, operation, dataset,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups
  FROM audit_log
), named AS (
  SELECT id, dataset, client, CAST(hour(timezone('Europe/London', date_time)) AS INTEGER) AS hour,
         date_time >= TIMESTAMP '2024-03-31 23:00' AS later,
         unnest(CASE WHEN len(groups) > 0 THEN list_distinct(groups) ELSE ['No group'] END) AS group_name
  FROM ev WHERE date_time >= TIMESTAMP '2024-03-01' AND date_time < TIMESTAMP '2024-04-30 23:00'
), cells AS (
  SELECT dataset, client, group_name, hour, count(DISTINCT id) FILTER (WHERE NOT later) AS searches_before,
         count(DISTINCT id) FILTER (WHERE later) AS searches_after
  FROM named GROUP BY CUBE (dataset, client, group_name, hour)
), busier AS (
  SELECT greatest(count(DISTINCT id) FILTER (WHERE later), count(DISTINCT id) FILTER (WHERE NOT later)) AS n FROM named
)
SELECT cells.*, searches_after - searches_before AS change
FROM cells, busier WHERE n > 0 AND abs(searches_after - searches_before) >= 0.01 * n
