"""The dataset catalog: which datasets reports draw, in which order, with which label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("dataset", "display_order", "label", "in_daily_series")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CATALOG_COLUMNS)


def report_datasets(catalog: DataFrame) -> DataFrame:
    """Catalog rows drawn as daily series."""
    return catalog.where(F.col("in_daily_series"))


def small_dimension(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else leave it as is.

    The count is taken first, so the broadcast happens only with a checked
    size; a larger table joins by the usual shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
