"""Runnable jobs: each reads the tables in a folder and returns one result DataFrame.

A job is a function ``job(spark, data_dir, p=EXAMPLE)``.  ``data_dir`` holds
the tables as Parquet (``audit_log.parquet``, ``audit_feed.parquet``,
``report_requests.parquet``, ``dataset_catalog.parquet``).  Report parameters
come from :data:`auditlens.jobs.params.EXAMPLE`, the example configuration
these jobs ship with; pass another :class:`JobParams` to change them.

Modules:

- ``events``: filtered events (time range, London-date window, month to
  date, group match and exclusions, ungrouped, web traffic, combined), group
  text, the raw scan and appending to an event table;
- ``usage``: counts by day, dataset, group, user, client and month, totals,
  the dashboard, cost saving, daily series, the usage report, distinct users
  (exact and estimated), per-account summaries, top accounts, the forecast of
  daily searches, gaps in the log, new levels of use and what drove a change;
- ``accounts``: working sessions, unusual days, group membership over time and
  landed events in conflict with it, the accounts that opened each record, how
  searches end, retention, and old events without personal data;
- ``groups``: group ids, teams-first order, parents, child flags, the pivot,
  the group table, ancestry, usage with
  all units below, the group catalog and per-group filtered totals;
- ``hourly``: hourly counts, grid, averages and profiles, also per group;
- ``history``: month labels, monthly counts, the month axis and cumulative
  history;
- ``quality``: data quality counts, repeated ids, request validation and
  replay;
- ``feed``: feed parsing, quarantine, lateness, upsert into the event store,
  the incremental daily rollup, export loading and JSON export;
- ``streams``: the same ingestion and rollups run as a Structured Streaming
  query over the feed.

Each job with a fully determined result has its reference SQL (DuckDB, over
views named after the tables) in ``<job name>.sql`` beside these modules.
"""

from auditlens.jobs.params import EXAMPLE, JobParams

__all__ = ["EXAMPLE", "JobParams"]
