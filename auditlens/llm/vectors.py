"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, one per vector half, span a grid of cells.  A vector is stored in
its nearest cell and visits the cells nearest to it, in the order of the summed
distances of the halves (the multi-sequence order).  The number of visits is the
smallest that reaches the target recall for links at the threshold, tried on a sample
of distinct vectors.  A visit is left out where the cell is too far from the vector to
hold a linked one.  All vectors that meet in a cell are compared exactly, in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from auditlens.llm.components import connected_components
from auditlens.llm.sampling import smallest_hashes
from auditlens.sources.catalog import small_dimension

BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Grid:
    halves: tuple[np.ndarray, np.ndarray]  # codebooks
    visits: int

    def cells(self, x: np.ndarray, reach: float = np.inf) -> np.ndarray:
        """The cells nearest to each row of unit vectors, nearest first; -1 for cells beyond ``reach``.

        What lies in a cell is nearer to its two centres than to the row's own, so it is at
        least as far from the row as the planes between those centres.
        """
        visits, k, cut, near = self.visits, len(self.halves[0]), self.halves[0].shape[1], []
        for part, book in zip((x[:, :cut], x[:, cut:]), self.halves, strict=True):
            distance = (book**2).sum(axis=1) - 2 * part @ book.T
            few = min(k, visits)
            order = np.argpartition(distance, few - 1, axis=1)[:, :few]
            order = np.take_along_axis(order, np.argsort(np.take_along_axis(distance, order, axis=1), axis=1, kind="stable"), axis=1)
            sorted_ = np.take_along_axis(distance, order, axis=1)
            apart = np.sqrt(((book[order] - book[order[:, :1]]) ** 2).sum(axis=2))
            near.append((order, sorted_, (sorted_ - sorted_[:, :1]) / np.maximum(2 * apart, 1e-12)))
        # A cell at ranks (i, j) has (i + 1) * (j + 1) - 1 cells that are no farther.
        pairs = np.array([(i, j) for i in range(min(k, visits)) for j in range(min(k, visits // (i + 1)))])
        total = near[0][1][:, pairs[:, 0]] + near[1][1][:, pairs[:, 1]]
        best, row = np.argsort(total, axis=1, kind="stable")[:, :visits], np.arange(len(x))[:, None]
        first, second = pairs[best, 0], pairs[best, 1]
        cells = near[0][0][row, first] * k + near[1][0][row, second]
        return np.where(near[0][2][row, first] ** 2 + near[1][2][row, second] ** 2 <= reach**2 + 1e-9, cells, -1)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small components."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def codebook(x: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=False)].copy()
    for _ in range(rounds):
        own = ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def at_cosine(x: np.ndarray, cosine: float, seed: int = 3) -> np.ndarray:
    """For each unit vector another one at just this cosine, in a random direction."""
    away = np.random.default_rng(seed).normal(size=x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    return cosine * x + np.sqrt(max(0.0, 1 - cosine**2)) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)


def meeting_ranks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many visits each pair needs until one side reaches the other's cell, one more than there are if none does."""
    hits = (a == b[:, :1]) | (b == a[:, :1])
    return np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, a.shape[1] + 1)


def fit_grid(sample: np.ndarray, rows: int, threshold: float, recall: float, visits: int = 64) -> Grid:
    """Codebooks sized so that a cell holds some dozens of ``rows``, and the visits that reach ``recall``.

    Only distinct vectors count, as copies always meet.  One half fits the codebooks.
    The visits must suffice for vectors of the other half moved just to the threshold,
    and for the weakest link of each.  If the first ``visits`` don't, more are tried.
    """
    x, cut = np.unique(unit(sample), axis=0), max(1, sample.shape[1] // 2)
    fitted, tried = x[::2], np.arange(1, len(x), 2) if len(x) > 1 else np.arange(1)
    k = int(np.clip(np.sqrt(rows / 64), 1, len(fitted)))
    halves = codebook(fitted[:, :cut], k, 1), codebook(fitted[:, cut:], k, 2)
    moved, weakest = at_cosine(x[tried], threshold), np.full(len(x), -1)
    for own in np.array_split(tried, -(-len(tried) // 1000)):
        near = x[own] @ x.T
        near[(near < threshold) | (own[:, None] == np.arange(len(x)))] = 2
        weakest[own] = np.where(near.min(axis=1) < 2, near.argmin(axis=1), -1)
    linked = np.flatnonzero(weakest >= 0)
    while True:
        grid = Grid(halves, min(visits, k * k))
        cells = grid.cells(x)
        ranks = [meeting_ranks(cells[tried], grid.cells(moved)), meeting_ranks(cells[linked], cells[weakest[linked]])]
        needed = max(int(np.quantile(r, recall, method="higher")) for r in ranks if len(r))
        if needed <= grid.visits:
            return Grid(halves, needed)
        visits *= 4


def _link_cell(cell: pd.DataFrame, threshold: float, number: type) -> pd.DataFrame:
    """Links between a cell's stored vectors and its visitors.

    ``n`` counts a vector's links found here.  If the stored one of a pair doesn't visit
    the other's cell, its link is counted here as well, so that each side counts once.
    ``other`` is the smallest id connected within the cell: enough to keep what links
    connect, without listing pairs.
    """
    ids, home, here = cell["id"].to_numpy(), cell["home"].to_numpy(), cell["cell"].iloc[0]
    stored, asks = cell["stored"].to_numpy(), cell["asks"].to_numpy()
    x = unit(np.frombuffer(b"".join(cell["raw"]), number).reshape(len(cell), -1).astype(np.float64))
    m, q = np.flatnonzero(stored), np.flatnonzero(asks)
    near = (x[q] @ x[m].T >= threshold) & (ids[q][:, None] != ids[m])
    n = np.zeros(len(ids), np.int64)
    n[q] += near.sum(axis=1)
    guests = home[q] != here
    if guests.any() and len(m):
        one_sided = near[guests]
        for cells in np.stack(cell["cells"].to_numpy()[m]).T:
            one_sided &= cells != home[q][guests][:, None]
        n[m] += one_sided.sum(axis=0)
    label, top = ids.copy(), np.iinfo(np.int64).max
    while near.any():
        before = label.copy()
        label[q] = np.minimum(label[q], np.where(near, label[m], top).min(axis=1))
        label[m] = np.minimum(label[m], np.where(near, label[q][:, None], top).min(axis=0))
        if (label == before).all():
            break
    kept = (n > 0) | (label != ids)
    return pd.DataFrame({"id": ids[kept], "n": n[kept], "other": label[kept]})


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _links(good: DataFrame, threshold: float, recall: float, sample: int, block_rows: int) -> DataFrame | None:
    """Links between vectors of one width, ``id`` and ``v``, as _link_cell gives them; None without two vectors."""
    total = good.count()
    # Codebooks grow with the square root of the table, and so must the vectors to fit them on.
    few = smallest_hashes(good, ["id"], max(sample, int(20 * np.sqrt(total / 64))), total).select("v")
    fit = np.array([r[0] for r in few.collect()], np.float64)
    if len(fit) < 2:
        return None
    number = np.float32 if good.schema["v"].dataType == ArrayType(FloatType()) else np.float64
    shared, reach = good.sparkSession.sparkContext.broadcast(fit_grid(fit, total, threshold, recall)), float(np.sqrt(max(0.0, 2 - 2 * threshold)))

    @F.arrow_udf("struct<raw binary, cells array<int>>")
    def place(values: pa.Array) -> pa.Array:
        raw = values.flatten().to_numpy(zero_copy_only=False).astype(number).reshape(len(values), -1)
        cells = shared.value.cells(unit(raw.astype(np.float64)), reach).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array([r.tobytes() for r in raw], pa.binary()), pa.array(cells.tolist(), pa.list_(pa.int32()))], ["raw", "cells"])

    placed = good.select("id", place("v").alias("p")).select("id", "p.raw", "p.cells", F.element_at("p.cells", 1).alias("home")).checkpoint()
    # Crowded cells are compared in blocks; there are at most as many as grid cells.
    crowded = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")).where("blocks > 1")
    visits = placed.withColumn("cell", F.explode(F.filter("cells", lambda c: c >= 0)))
    visits = visits.join(small_dimension(crowded), "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, every = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = visits.withColumn("own", own).withColumn("block", F.explode(every))
    # Group (a, b) holds the a-th block of those who ask and the b-th of those stored.
    is_home = F.col("home") == F.col("cell")
    asking = meets.select("*", F.col("own").alias("a"), F.col("block").alias("b"), F.lit(True).alias("asks"))
    asking = asking.withColumn("stored", is_home & (F.col("b") == F.col("own")))
    stored = meets.where(is_home & (F.col("block") != F.col("own"))).select(
        "*", F.col("block").alias("a"), F.col("own").alias("b"), F.lit(False).alias("asks"), F.lit(True).alias("stored")
    )
    groups = asking.union(stored).select("cell", "a", "b", "id", "raw", "cells", "home", "asks", "stored")
    return groups.groupBy("cell", "a", "b").applyInPandas(lambda cell: _link_cell(cell, threshold, number), "id long, n long, other long").checkpoint()


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, recall: float = 0.99, sample: int = 8000,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors by cosine: key, ``n_links``, ``component_id`` and ``kept``.

    Null, empty and zero vectors and those with null or non-finite components link with
    nothing, nor do vectors of different widths.  A vector is ``kept`` if it has the
    smallest id of its component.  Rows that repeat an id are one vector of several
    spellings: they don't link with each other, and each adds the links it has.  The grid
    is fitted on ``sample`` vectors or, in large tables, more (those with the smallest key
    hashes); every vector is indexed.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"))
    good = rows.where(usable(F.col("v")) & F.col("id").isNotNull())
    widths = [r[0] for r in good.select(F.size("v")).distinct().collect()]
    found = [f for w in widths if (f := _links(good.where(F.size("v") == w), threshold, recall, sample, block_rows)) is not None]
    if not found:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.union, found)
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    out = rows.select("id").join(counts, "id", "left").join(components, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
