-- Reference SQL (DuckDB) for the audit_quality_report query, over views named after the tables.
WITH ev AS (SELECT DISTINCT ON (id) * FROM audit_log),
known AS (SELECT dataset FROM dataset_catalog WHERE in_daily_series),
flags AS (
  SELECT
    (SELECT count(*) FROM audit_log) - (SELECT count(*) FROM ev) AS repeated_rows,
    count(*) FILTER (WHERE dataset NOT IN (SELECT dataset FROM known)) AS unknown_dataset,
    count(*) FILTER (WHERE list_contains(list_transform(groups, lambda x: x IS NULL), true)) AS null_group_element,
    count(*) FILTER (WHERE list_contains(groups, '')) AS empty_group_element,
    count(*) FILTER (WHERE len(list_distinct(list_filter(groups, lambda x: x IS NOT NULL))) < len(list_filter(groups, lambda x: x IS NOT NULL))) AS repeated_group_element,
    count(*) FILTER (WHERE date_time > TIMESTAMPTZ '2024-12-20 12:00:00+00') AS future_dated,
    count(*) FILTER (WHERE regexp_matches(username, '^\s|\s$')) AS padded_username
  FROM ev
)
SELECT issue, CAST(n AS BIGINT) AS rows FROM flags
UNPIVOT (n FOR issue IN (repeated_rows, unknown_dataset, null_group_element, empty_group_element, repeated_group_element, future_dated, padded_username))
