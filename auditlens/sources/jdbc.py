"""Reading the audit table from a relational database in parallel id ranges.

The read is split into half-open ranges of ``id`` that together cover every
possible value (the first range has no lower bound, the last no upper bound,
and a separate split takes null ids), so no row is lost or read twice
whatever the ids' gaps or skew.  Boundaries default to equal-width ranges
between the smallest and largest id; pass quantiles as ``boundaries`` when
ids are skewed, to balance the splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.sources.audit import AUDIT_SCHEMA, check_audit_schema


def id_boundaries(lo: int, hi: int, parts: int) -> list[int]:
    """Interior boundaries splitting ``[lo, hi]`` into ``parts`` equal-width ranges."""
    if parts <= 1 or hi <= lo:
        return []
    step = (hi - lo + 1) / parts
    out = sorted({lo + int(step * i) for i in range(1, parts)})
    return [b for b in out if lo < b <= hi]


def id_range_predicates(boundaries: Sequence[int], column: str = "id") -> list[str]:
    """WHERE clauses of half-open ranges cut at ``boundaries``, plus one for null ids."""
    b = sorted(set(int(x) for x in boundaries))
    if not b:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {b[0]}"]
    preds += [f"{column} >= {x} AND {column} < {y}" for x, y in zip(b, b[1:])]
    preds.append(f"{column} >= {b[-1]}")
    preds.append(f"{column} IS NULL")
    return preds


def read_audit_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    num_partitions: int = 64,
    boundaries: Sequence[int] | None = None,
) -> DataFrame:
    """Read the audit table over JDBC into a DataFrame with the audit schema.

    ``groups`` must arrive as an array of strings (PostgreSQL text arrays do)
    and ``date_time`` as an instant.
    """
    if boundaries is None:
        query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) id_bounds"
        row = spark.read.jdbc(url, query, properties=properties).first()
        lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
        boundaries = [] if lo is None else id_boundaries(int(lo), int(hi), num_partitions)
    df = spark.read.jdbc(
        url, table, predicates=id_range_predicates(boundaries), properties=properties
    )
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])
    return check_audit_schema(typed)
