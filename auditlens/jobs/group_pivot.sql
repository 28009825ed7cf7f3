-- Reference SQL (DuckDB) for the group_pivot query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
g AS (SELECT unnest(groups) AS name, dataset FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00'),
ubg AS (
  SELECT name, dataset, CAST(sum(c) AS BIGINT) AS count FROM (
    SELECT name, dataset, count(*) AS c FROM g GROUP BY name, dataset
    UNION ALL
    SELECT 'No group' AS name, dataset, count(*) AS c FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00' AND len(groups) = 0 GROUP BY dataset
  ) GROUP BY name, dataset
),
piv AS (
  SELECT name,
    CAST(coalesce(sum(CASE WHEN dataset = 'birth' THEN count END), 0) AS BIGINT) AS birth,
    CAST(coalesce(sum(CASE WHEN dataset = 'death' THEN count END), 0) AS BIGINT) AS death,
    CAST(coalesce(sum(CASE WHEN dataset = 'marriage' THEN count END), 0) AS BIGINT) AS marriage,
    CAST(coalesce(sum(CASE WHEN dataset = 'partnership' THEN count END), 0) AS BIGINT) AS partnership,
    CAST(sum(count) AS BIGINT) AS total
  FROM ubg GROUP BY name
)
SELECT * FROM piv
