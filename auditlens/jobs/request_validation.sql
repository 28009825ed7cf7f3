-- Reference SQL (DuckDB) for the request_validation query, over views named after the tables.
WITH rq AS (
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
)
SELECT request_id, is_valid, window_start, window_end, problem FROM res
