"""The audit table: its declared schema, reading it, and loading exports.

One row is one request to the lookup service.  Exports of the table overlap,
so the same event (same ``id``) can appear on several identical rows; every
count in this package counts an id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.session import ROWS_PER_TASK, session_conf, writer_tasks

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.TimestampType()),
        T.StructField("username", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("groups", T.ArrayType(T.StringType())),
        T.StructField("operation", T.StringType()),
        T.StructField("dataset", T.StringType()),
    ]
)

AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """An input's columns or types differ from the declared audit schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_audit_schema(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if it has exactly the eight audit columns and types.

    Files whose columns or types differ are rejected rather than coerced, so a
    changed export format fails loudly instead of silently producing nulls.
    """
    if _shape(df.schema) != _shape(AUDIT_SCHEMA):
        raise SchemaMismatch(
            f"expected columns {_shape(AUDIT_SCHEMA)}, found {_shape(df.schema)}"
        )
    return df


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read audit log files (Parquet) and enforce the declared schema."""
    return check_audit_schema(spark.read.parquet(path))


def without_null_groups(df: DataFrame) -> DataFrame:
    """Remove null elements from ``groups``; other elements keep their order."""
    return df.withColumn("groups", F.filter("groups", lambda g: g.isNotNull()))


def distinct_events(df: DataFrame, *order: str, rows: int | None = None, dealt: bool = False) -> DataFrame:
    """One row per event id, with null group elements removed.

    Rows that share an id are copies, identical in every column, so removing
    repeated rows leaves one row per id.  That is a hash aggregation, and copies
    are combined inside each task before a shuffle.

    Whole events are dealt out by id first.  Few of them are copies, so a task that
    combined what it reads would hold all of its files in memory.  They are counted
    before, so that a task holds about as many events however large the log is.  Narrower
    rows, which are what counts need, are combined as they are read: even an id whose copies
    made up a large share of the log then reaches the reducer as a handful of rows.

    ``order`` deals whole events out by ranges of these columns, the same in all copies,
    instead of by id.  They can then be written in that order without another shuffle.
    ``rows`` saves counting where a filter is dear: the number of rows, or of those before
    the filter.  ``dealt`` says that the events were dealt out before, by columns of ``df``.

    Apply row filters before this step: they commute with it, and filtering
    first lets Parquet skip data and keeps the shuffle small.
    """
    if "groups" in df.columns:
        df = without_null_groups(df)
    if set(AUDIT_COLUMNS) <= set(df.columns) and not dealt:
        spark, rows = df.sparkSession, df.count() if rows is None else rows
        if order:
            df = df.repartitionByRange(writer_tasks(spark, rows), *order)
        elif rows > ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
            df = df.repartition(-(-rows // ROWS_PER_TASK), "id")
        else:
            df = df.repartition("id")
    return df.distinct()


def load_audit_exports(
    spark: SparkSession,
    paths: list[str] | str,
    target: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Load export files into a clean event table partitioned by UTC date.

    Enforces the schema, keeps one row per id, removes null group elements and
    writes Parquet partitioned by ``event_date`` with microsecond timestamps
    (so time filters can use row-group statistics).  Rows are dealt to writer
    tasks by ranges of (date, id), so the more rows a date has, the more tasks
    write it.  The result depends only on
    the set of rows read, so loading the same files again, or in another order,
    writes the same table.  Returns the written table.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = None
    for p in paths:
        part = read_audit(spark, p)
        raw = part if raw is None else raw.unionByName(part)
    clean = distinct_events(raw.withColumn("event_date", F.to_date("date_time")), "event_date", "id")
    with session_conf(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        clean.write.mode(mode).partitionBy("event_date").parquet(target)
    return read_event_table(spark, target)


def append_audit(df: DataFrame, target: str, rows: int = 0) -> None:
    """Append audit events to an event table partitioned by UTC date.

    The log is append-only: rows are added, never updated.  Ids come from the
    producer; appending the same events twice stores two copies, which every
    count in this package reads as one event.  ``rows`` says how many there are about, so
    that a large number is dealt to more tasks.
    """
    spark = df.sparkSession
    new = without_null_groups(check_audit_schema(df)).withColumn(
        "event_date", F.to_date("date_time")
    )
    with session_conf(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"):
        (
            new.repartitionByRange(writer_tasks(spark, rows), "event_date", "id")
            .write.mode("append")
            .partitionBy("event_date")
            .parquet(target)
        )


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`load_audit_exports`."""
    schema = T.StructType(AUDIT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)
