-- Reference SQL (DuckDB) for the group_ancestry query, over views named after the tables.
WITH RECURSIVE ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
), g AS (SELECT unnest(groups) AS name, dataset FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00'),
ubg AS (
  SELECT name, dataset, CAST(sum(c) AS BIGINT) AS count FROM (
    SELECT name, dataset, count(*) AS c FROM g GROUP BY name, dataset
    UNION ALL
    SELECT 'No group' AS name, dataset, count(*) AS c FROM ev WHERE date_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date_time < TIMESTAMPTZ '2024-04-30 23:00:00+00' AND len(groups) = 0 GROUP BY dataset
  ) GROUP BY name, dataset
), ord AS (
  SELECT name, CAST(row_number() OVER (ORDER BY CASE WHEN starts_with(name, '/Team') THEN 0 ELSE 1 END, name) AS INTEGER) AS position,
         regexp_replace(regexp_replace(name, '^(/Team |/[A-Za-z0-9_]+ - )', ''), '[^A-Za-z0-9_]', '', 'g') AS id
  FROM (SELECT DISTINCT name FROM ubg)
), par AS (
  SELECT c.name,
         arg_min(p.name, p.position) AS parent_name
  FROM ord c LEFT JOIN ord p
    ON p.position < c.position
   AND CASE WHEN p.id = '' THEN regexp_matches(c.name, '[A-Za-z0-9_]')
            ELSE regexp_matches(c.name, '(^|[^A-Za-z0-9_])' || p.id || '($|[^A-Za-z0-9_])') END
  GROUP BY c.name
),
chain(name, cur, depth) AS (
  SELECT name, name, 0 FROM par
  UNION ALL
  SELECT c.name, p.parent_name, c.depth + 1 FROM chain c JOIN par p ON p.name = c.cur WHERE p.parent_name IS NOT NULL
)
SELECT name, arg_max(cur, depth) AS root_name, CAST(max(depth) AS INTEGER) AS depth FROM chain GROUP BY name
