"""Exposing a global order as a 1..n ``position`` column without a single task.

A window with ``orderBy`` and no ``partitionBy`` would move every row into one
task.  Instead the rows are range-partitioned and sorted by the order keys
and pinned with a reliable checkpoint, so that each partition holds a
contiguous slice of the order.  Per-partition row counts (one row per
partition, a size fixed by the partition count, not by the data) give each
partition its offset, and a row's position is its offset plus its rank inside
the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` numbering the rows 1..n in ``order`` (ties in arbitrary order)."""
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    # The identifier counts a partition's rows in its lower 33 bits.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), row.alias("_rn"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int"))
        .drop("_part", "_n", "_offset", "_rn")
    )
