"""Alerts about accounts that open many different records within a day, kept current from the feed.

Every batch of messages updates three logs, each with one folder per batch:

- ``versions``: the message that counts for each id, so that a correction is noticed;
- ``openings``: records opened (+1) and openings that a correction took back (-1), by month;
- ``alerts``: the dates of accounts that the batch changed, worked out anew.

A batch reads only what earlier batches wrote and overwrites its own folders, so running it
again after a stop changes nothing.  It reads no openings but those of the accounts and dates
that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.operators.accounts import opened_record, records_in_reach
from auditlens.plans.ingest import BatchLog, EventStore, changed_versions
from auditlens.session import writer_tasks

OPENING = "username string, dataset string, record string, date_time timestamp"
BUCKETS = 64


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _standing(openings: DataFrame) -> DataFrame:
    """Openings that no correction took back."""
    keys = [c for c in openings.columns if c != "n"]
    return openings.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")


def _newest(alerts: DataFrame) -> DataFrame:
    """The last word on each account and date."""
    row = F.max_by(F.struct(*alerts.columns), "batch").alias("row")
    return alerts.groupBy("username", "date").agg(row).select("row.*")


class AccessAlerts:
    """Accounts with ``limit`` or more distinct records opened within ``hours``, stored at ``root``.

    Give it to :func:`auditlens.streaming.feed_stream.ingest` to keep it current.
    """

    def __init__(self, spark: SparkSession, root: str, limit: int = 3, hours: int = 24):
        self.spark, self.limit, self.hours = spark, limit, hours
        versions = f"id long, {OPENING}, received_at timestamp, feed_seq long, bucket long"
        alerts = "username string, date date, first_alert timestamp, most_records long, batch long"
        self.versions = BatchLog(spark, f"{root}/versions", _schema(versions))
        self.openings = BatchLog(spark, f"{root}/openings", _schema(f"{OPENING}, n long, month date"), _standing)
        self.alerts = BatchLog(spark, f"{root}/alerts", _schema(alerts), _newest)

    def update(self, store: EventStore, messages: DataFrame, batch: int) -> None:
        """Apply batch ``batch`` of valid messages.  Only the feed counts, so ``store`` isn't asked."""
        bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS))
        incoming = messages.withColumns({"record": opened_record(), "bucket": bucket})
        old, new = changed_versions(self.versions, incoming, batch)
        changes = old.withColumn("n", F.lit(-1)).unionByName(new.withColumn("n", F.lit(1))).where("record <> ''")
        changes = _standing(changes.select("username", "dataset", "record", "date_time", F.col("n").cast("long").alias("n")))
        self._write(self.openings, changes.withColumn("month", F.trunc("date_time", "month")), batch, "month")
        self._write(self.versions, new, batch, "bucket")
        new.unpersist()
        self._write(self.alerts, self._renewed(batch), batch)

    def _write(self, log: BatchLog, rows: DataFrame, batch: int, *partitions: str) -> None:
        if partitions:
            rows = rows.repartitionByRange(writer_tasks(self.spark), *partitions, rows.columns[0])
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(f"{log.path}/batch={batch}")

    def _renewed(self, batch: int) -> DataFrame:
        """Reach on the dates that the batch's openings can change, 0 where none are left."""
        written = self.spark.read.schema(self.openings.schema).parquet(f"{self.openings.path}/batch={batch}")
        span = F.make_dt_interval(hours=F.lit(self.hours))
        reached = F.sequence(F.to_date("date_time"), F.to_date(F.col("date_time") + span))
        touched = written.select("username", F.explode(reached).alias("date")).distinct()
        # Reach on a date depends on openings up to ``hours`` before it.
        back = -(-self.hours // 24)
        needed = touched.select("username", F.explode(F.sequence(F.date_sub("date", back), "date")).alias("date")).distinct()
        low, high = needed.agg(F.trunc(F.min("date"), "month"), F.max("date")).first()
        folded, later = (part.where(F.col("month").between(F.lit(low), F.lit(high))) for part in self.openings.parts(batch + 1))
        openings = folded.unionByName(later).withColumn("date", F.to_date("date_time"))
        openings = _standing(openings.join(needed, ["username", "date"], "left_semi"))
        reach = records_in_reach(openings, self.limit, self.hours)
        return touched.join(reach, ["username", "date"], "left").select(
            "username", "date", "first_alert", F.coalesce("most_records", F.lit(0)).alias("most_records"), F.lit(batch).cast("long").alias("batch")
        )

    def read(self) -> DataFrame:
        """Current alerts: ``username, date, first_alert, most_records``."""
        return _newest(self.alerts.read()).where(F.col("most_records") >= self.limit).drop("batch")

    def fold(self) -> None:
        """Fold the batches so far, so that later batches and reads skip their folders."""
        self.versions.fold("bucket")
        self.openings.fold("month")
        self.alerts.fold()
