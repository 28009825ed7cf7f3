"""Bounded samples by hash: the same rows however a table is partitioned."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, columns: list[str], most: int, total: int | None = None) -> DataFrame:
    """The ``most`` rows with the smallest hashes of ``columns``, in that order.

    Only rows below a cut-off are ordered.  It lets through ``most`` of the ``total`` rows
    and a margin, so what tasks return to the driver doesn't grow with their number.
    """
    total = rows.count() if total is None else total
    share = (most + 6 * sqrt(most) + 20) / max(total, 1)
    hashed = F.xxhash64(*columns)
    few = rows.where(hashed < F.lit(int(share * 2**64) - 2**63)) if share < 1 else rows
    return few.orderBy(hashed, *columns).limit(most)
