"""Session conventions the operators rely on."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and render instants in UTC.

    UTC calendar dates, UTC hours and month starts are computed with Spark's
    session-zone functions (``to_date``, ``date_trunc``), and local London
    times with ``from_utc_timestamp``; both assume a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def allow_repeated_fields(spark: SparkSession) -> SparkSession:
    """Let JSON objects that name a field twice be parsed; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the context's checkpoint directory, or else ``spark.checkpoint.dir``
    from the application's configuration.  Raises if neither is set: on a
    cluster this must be a shared file system, never a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs "
            "that keep state or cut lineage"
        )
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


# Rows of events that a task combines or sorts at a time, at up to about 1 kB each.
ROWS_PER_TASK = 250_000


def writer_tasks(spark: SparkSession, rows: int = 0) -> int:
    """Number of tasks for partitioned writes: the session's shuffle partition count.

    Given explicitly so adaptive execution does not coalesce a small input
    into one task that would then write every partition folder in turn.  With ``rows``,
    the size of a large input, there are enough tasks for ``ROWS_PER_TASK`` each.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` if they are too many for one task.

    Adaptive execution sizes tasks by the compressed bytes that they read, so a task that sorts or
    holds its rows would need more memory the larger the table is.
    """
    return df.repartition(writer_tasks(df.sparkSession, rows), *keys) if rows > ROWS_PER_TASK else df


def having(df: DataFrame, wanted: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are in ``wanted``, which has about ``rows`` rows.

    If these are many, only they are held in memory; ``df`` passes by them unsorted.
    """
    if rows > ROWS_PER_TASK:
        wanted = deal(wanted, rows, *keys).hint("shuffle_hash")
    return df.join(wanted, list(keys), "left_semi")
