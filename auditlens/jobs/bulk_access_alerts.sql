-- Reference SQL (DuckDB) for the bulk_access_alerts query, over views named after the tables.
WITH fj AS (SELECT feed_seq, received_at, payload, try_cast(payload AS JSON) AS j FROM audit_feed),
ft AS (
  SELECT *, json_extract_string(j, '$.date_time') AS dt,
    try_cast(regexp_replace(json_extract_string(j, '$.date_time'), '^(.{10}T[0-9]{2}:[0-9]{2})(Z|[+-])', '\1:00\2') AS TIMESTAMPTZ) AS dt_parsed
  FROM fj
),
fc AS (
  SELECT *,
    CASE
      WHEN payload IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(j, '$.id'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.date_time'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.username'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.client'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.uri'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.groups'), 'NULL') = 'NULL'
        OR coalesce(json_type(j, '$.operation'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.dataset'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(j, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR try_cast(json_extract_string(j, '$.id') AS BIGINT) IS NULL
        OR json_type(j, '$.groups') <> 'ARRAY'
        OR NOT coalesce(list_bool_and(list_transform(json_type(j, '$.groups[*]'), lambda t: t IN ('VARCHAR', 'NULL'))), true)
        OR json_type(j, '$.date_time') <> 'VARCHAR' OR json_type(j, '$.username') <> 'VARCHAR'
        OR json_type(j, '$.client') <> 'VARCHAR' OR json_type(j, '$.uri') <> 'VARCHAR'
        OR json_type(j, '$.operation') <> 'VARCHAR' OR json_type(j, '$.dataset') <> 'VARCHAR' THEN 'bad_type'
      WHEN NOT regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})$') OR dt_parsed IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM ft
),
msg AS (
  SELECT feed_seq, received_at,
         CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
         dt_parsed AS date_time,
         json_extract_string(j, '$.username') AS username,
         json_extract_string(j, '$.client') AS client,
         json_extract_string(j, '$.uri') AS uri,
         list_filter(CAST(json_extract(j, '$.groups') AS VARCHAR[]), lambda x: x IS NOT NULL) AS groups,
         json_extract_string(j, '$.operation') AS operation,
         json_extract_string(j, '$.dataset') AS dataset
  FROM fc WHERE reason IS NULL
),
winner AS (
  SELECT * FROM msg QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_seq DESC) = 1
),
opened AS (
  SELECT username, dataset, regexp_extract(uri, '^/details/([^/?&#]+)', 1) AS record, date_time FROM winner
),
reach AS (
  SELECT o.username, o.date_time, count(DISTINCT (e.dataset, e.record)) AS records
  FROM opened o JOIN opened e ON e.username = o.username AND e.date_time <= o.date_time AND e.date_time > o.date_time - INTERVAL 24 HOUR
  WHERE o.record <> '' AND e.record <> '' GROUP BY ALL
)
SELECT username, CAST(timezone('UTC', date_time) AS DATE) AS date,
       min(date_time) FILTER (WHERE records >= 3) AS first_alert, max(records) AS most_records
FROM reach GROUP BY ALL HAVING max(records) >= 3
