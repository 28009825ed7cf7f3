"""Best-fit packing of documents into training sequences of a fixed size.

Documents are dealt at random to shards of bounded size and packed there, longest
first.  A shard keeps its open bins ordered by the room left.  Every bin carries
bitmaps of the sources and duplicate clusters it holds; a document goes to the
tightest bin with enough room that holds neither its source nor its cluster, found
by searching on from the first bin that has the room.  If there is none, a new bin is
opened, so a source with very many documents leaves bins less full.  Documents longer
than a bin fill bins of their own, and their remainder is packed like a document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 4096
BLOCK = 256


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item; ``sizes`` come longest first, all within ``capacity``.

    ``sources`` and ``clusters`` are small numbers from 0; -1 conflicts with nothing.
    """
    marks = np.stack([sources, np.where(clusters < 0, -1, clusters + sources.max(initial=-1) + 1)], axis=1)
    words = int(marks.max(initial=0)) // 64 + 1
    held = np.zeros((len(sizes), words), np.uint64)  # bitmaps by bin
    room, order = np.empty(0, np.int64), np.empty(0, np.int64)  # both by ascending room
    out, bins = np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        own = [(m >> 6, np.uint64(m & 63)) for m in marks[i].tolist() if m >= 0]
        at, found = int(np.searchsorted(room, size)), -1
        while at < len(order) and found < 0:
            block = order[at : at + BLOCK]
            free = np.ones(len(block), bool)
            for word, bit in own:
                free &= (held[block, word] >> bit) & np.uint64(1) == 0
            if free.any():
                found = at + int(free.argmax())
            at += BLOCK
        if found < 0:
            number, left, bins = bins, capacity - size, bins + 1
        else:
            number, left = int(order[found]), int(room[found]) - size
            room, order = np.delete(room, found), np.delete(order, found)
        for word, bit in own:
            held[number, word] |= np.uint64(1) << bit
        if left:
            at = int(np.searchsorted(room, left))
            room, order = np.insert(room, at, left), np.insert(order, at, number)
        out[i] = number
    return out


def _numbers(values: pd.Series) -> np.ndarray:
    """0, 1, ... for values that occur more than once, -1 for the others and for nulls."""
    codes = pd.factorize(values)[0]
    counts = np.bincount(codes[codes >= 0], minlength=1)
    shared = np.cumsum(counts > 1) - 1
    return np.where((codes >= 0) & (counts[codes] > 1), shared[codes], -1)


def _pack_shard(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """One row per packed piece of the shard's documents."""
    whole, rest = np.divmod(rows["size"].to_numpy(np.int64), capacity)
    piece = rows.loc[np.repeat(rows.index, whole)]
    start = np.concatenate([np.arange(n) for n in whole]) * capacity if whole.sum() else np.empty(0, np.int64)
    full = pd.DataFrame({"id": piece["id"], "start": start, "length": capacity, "bin": np.arange(len(piece)), "slot": 0})
    items = rows.assign(start=whole * capacity, length=rest)[(rest > 0) | (whole == 0)]
    items = items.sort_values(["length", "order"], ascending=[False, True], kind="stable")
    bins = best_fit(items["length"].to_numpy(np.int64), _numbers(items["source"]), _numbers(items["cluster"]), capacity)
    items = items.assign(bin=bins + len(full))
    items["slot"] = items.groupby("bin").cumcount()
    out = pd.concat([full, items[["id", "start", "length", "bin", "slot"]]])
    return out.assign(shard=rows["shard"].iloc[0])


def pack(docs: DataFrame, key: str, size: Column, source: Column, cluster: Column, capacity: int) -> DataFrame:
    """Assign every document to bins of ``capacity`` units; nothing is cut off or left out.

    Returns one row per piece: the key, ``start`` and ``length`` in units of ``size``,
    ``bin_id`` (``shard-number``) and ``slot``, the order within the bin.  A null size
    counts as zero; empty documents take a slot without room.  Null sources and
    clusters conflict with nothing.  Repeated rows are packed separately.
    """
    rows = docs.select(
        F.col(key).alias("id"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(source).alias("source"),
        cluster.alias("cluster"),
        source.isNull().alias("_no_source"),
    )
    rows = rows.withColumn("source", F.when(~F.col("_no_source"), F.col("source"))).drop("_no_source")
    shards = max(1, -(-docs.count() // SHARD_ROWS))
    order = F.xxhash64("id", "size", "cluster")
    dealt = rows.select("*", order.alias("order"), F.pmod(F.xxhash64(F.lit("shard"), "id", F.monotonically_increasing_id()), F.lit(shards)).alias("shard"))
    schema = f"id {docs.schema[key].dataType.simpleString()}, start long, length long, bin long, slot long, shard long"
    packed = dealt.groupBy("shard").applyInPandas(lambda rows: _pack_shard(rows, capacity), schema)
    return packed.select(F.col("id").alias(key), "start", "length", F.concat_ws("-", "shard", "bin").alias("bin_id"), "slot")
