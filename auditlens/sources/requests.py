"""Logged report requests, as received (parameters are raw text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUEST_COLUMNS = (
    "request_id",
    "requested_at",
    "route",
    "from_date",
    "to_date",
    "current_group",
    "without_group",
    "without_groups",
)

USAGE_ROUTES = ("/", "/data")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*REQUEST_COLUMNS)
