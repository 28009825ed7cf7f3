"""Data quality checks on the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.sources.audit import AUDIT_COLUMNS
from auditlens.sources.catalog import report_datasets, small_dimension

ISSUES = (
    "repeated_rows",
    "unknown_dataset",
    "null_group_element",
    "empty_group_element",
    "repeated_group_element",
    "future_dated",
    "padded_username",
)


def duplicate_audit_ids(df: DataFrame) -> DataFrame:
    """``id, copies, identical`` for ids on two or more rows.

    ``identical`` is true when all rows of the id agree in every column
    (lists compared element by element).
    """
    rows = df.groupBy(*AUDIT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        rows.groupBy("id")
        .agg(F.sum("n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))
        .where(F.col("copies") > 1)
    )


def audit_quality_report(df: DataFrame, catalog: DataFrame, as_of: datetime | str) -> DataFrame:
    """``issue, rows``: one row per issue type, 0 when none.

    ``repeated_rows`` counts rows beyond one per id; the other issues count
    events (ids).  A dataset is unknown unless it equals, exactly, a dataset
    the catalog shows in the daily series.  Rows are checked before copies are
    merged, so only ids and flags are shuffled.
    """
    known = small_dimension(
        report_datasets(catalog).select("dataset", F.lit(True).alias("_known")).distinct()
    )
    g = F.col("groups")
    non_null = F.filter(g, lambda e: e.isNotNull())
    checks = {
        "unknown_dataset": F.col("_known").isNull(),
        "null_group_element": F.exists(g, lambda e: e.isNull()),
        "empty_group_element": F.exists(g, lambda e: e.eqNullSafe(F.lit(""))),
        "repeated_group_element": F.size(F.array_distinct(non_null)) < F.size(non_null),
        "future_dated": F.col("date_time") > F.lit(TZ.as_instant(as_of)),
        "padded_username": F.col("username").rlike(r"(?U)\A\s|\s\z"),
    }
    per_id = (
        df.join(known, "dataset", "left")
        .select("id", *[F.when(c, 1).otherwise(0).alias(issue) for issue, c in checks.items()])
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), *[F.max(issue).alias(issue) for issue in checks])
    )
    totals = per_id.agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows"), *[F.sum(i).alias(i) for i in checks]
    )
    stacked = ", ".join(f"'{i}', coalesce(cast({i} as bigint), 0L)" for i in ISSUES)
    return totals.select(F.expr(f"stack({len(ISSUES)}, {stacked}) as (issue, rows)"))
