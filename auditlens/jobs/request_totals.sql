-- Reference SQL (DuckDB) for the request_totals query, over views named after the tables.
WITH ev AS (
  SELECT DISTINCT ON (id) id, date_time, username, client, uri,
         list_filter(groups, lambda x: x IS NOT NULL) AS groups, operation, dataset
  FROM audit_log
),
rq AS (
  SELECT request_id, requested_at,
         nullif(from_date, '') AS f, nullif(to_date, '') AS t,
         nullif(current_group, '') AS cg, nullif(without_group, '') AS wg, without_groups AS wgs
  FROM report_requests WHERE route IN ('/', '/data')
),
rd AS (
  SELECT *,
    CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f AS DATE) END AS fd,
    CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t AS DATE) END AS td
  FROM rq
),
rv AS (
  SELECT *,
    CASE WHEN f IS NOT NULL AND fd IS NULL THEN 'bad_from'
         WHEN t IS NOT NULL AND td IS NULL THEN 'bad_to'
         WHEN fd IS NOT NULL AND td IS NOT NULL AND td < fd THEN 'reversed' END AS problem
  FROM rd
),
res AS (
  SELECT request_id, problem IS NULL AS is_valid,
    CASE WHEN problem IS NULL THEN timezone('Europe/London', CAST(coalesce(fd, CAST(date_trunc('month', timezone('Europe/London', requested_at)) AS DATE)) AS TIMESTAMP)) END AS window_start,
    CASE WHEN problem IS NULL THEN timezone('Europe/London', CAST(td AS TIMESTAMP)) END AS window_end,
    problem, cg, wg, wgs
  FROM rv
),
evt AS (SELECT date_time, groups, ('{' || array_to_string(list_transform(groups, lambda e: CASE WHEN e = '' OR lower(e) = 'null' OR regexp_matches(e, '[ \t\n\x0B\f\r,{}"\\]') THEN '"' || replace(replace(e, '\', '\\'), '"', '\"') || '"' ELSE e END), ',') || '}') AS t FROM ev)
SELECT r.request_id, count(e.date_time) AS searches
FROM res r LEFT JOIN evt e
  ON e.date_time >= r.window_start AND (r.window_end IS NULL OR e.date_time < r.window_end)
 AND (r.cg IS NULL OR (lower(e.t) LIKE '%' || replace(lower(r.cg), '\', '\\') || '%' ESCAPE '\'))
 AND (r.wg IS NULL OR NOT (lower(e.t) LIKE '%' || replace(lower(r.wg), '\', '\\') || '%' ESCAPE '\'))
 AND (r.wgs IS NULL OR NOT list_has_any(e.groups, list_filter(r.wgs, lambda x: x IS NOT NULL)))
WHERE r.is_valid
GROUP BY r.request_id
