"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has a bit set if more than half of its word shingles'
64-bit hashes do.  Fingerprints link if they differ in at most ``distance`` bits.
Cut into ``(distance + 1) // 2`` segments (two for three bits), linked
fingerprints have a segment in which they differ in one bit at most.  So every
distinct fingerprint is filed under each of its segments once as it is and once
with each bit left out, and only fingerprints filed under the same key are
compared.  Copies share a fingerprint and are filed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.components import connected_components

HASH_SEED = 42
SALTS = 16


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles; A-Z are lowered, words end at ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1).tolist()
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :], strict=False)), np.uint64, len(words) - size + 1
    )
    count = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        count += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(count * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed long; null and wordless texts have zero."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(out.view(np.int64))

    return simhash(text)


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    parts = max(1, (distance + 2) // 2)
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def variant_keys(fingerprints: DataFrame, distance: int) -> DataFrame:
    """``fp`` under all its keys: ``slot`` names the segment and the bit left out (or none)."""
    variants = []
    for number, (first, width) in enumerate(_segments(distance)):
        part = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit(-1 if width == 64 else (1 << width) - 1))
        for bit in range(-1, width):
            kept = part if bit < 0 else part.bitwiseAND(F.lit(~(1 << bit) if bit < 63 else (1 << 63) - 1))
            variants.append(F.struct(F.lit(number * 65 + bit + 1).cast("short").alias("slot"), kept.alias("key")))
    return fingerprints.select("fp", F.explode(F.array(*variants)).alias("v")).select("v.slot", "v.key", "fp")


def _links(fps: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever lies within the distance, without listing all pairs.

    Takes one fingerprint at a time and links it to everything near it that no
    other has reached yet; those are taken next.
    """
    rest = fps
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            batch = reached.pop()
            for seed in batch:
                near = np.bitwise_count(rest ^ seed) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    yield np.full(len(found), seed), found
                    reached.append(found)
                    if not len(rest):
                        break


def _link_sorted(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (slot, key); a run may span batches."""
    held = None
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("slot", "key", "fp")])
        held = rows if held is None else np.concatenate([held, rows], axis=1)
        changed = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0))
        if len(changed):
            yield _link_runs(held[:, : changed[-1] + 1], distance)
            held = held[:, changed[-1] + 1 :].copy()
    if held is not None:
        yield _link_runs(held, distance)


def _link_runs(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    first = np.flatnonzero(np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]))
    sizes, fps = np.diff(np.append(first, rows.shape[1])), rows[2].view(np.uint64)
    pairs = first[sizes == 2]
    near = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= distance]
    left, right = [fps[near]], [fps[near + 1]]
    for at, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        for a, b in _links(fps[at : at + size], distance):
            left.append(a)
            right.append(b)
    a, b = np.concatenate(left), np.concatenate(right)
    found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1) if len(a) else np.empty((2, 0), np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(found)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint every text and group those reachable over links.

    Returns one row per input row: the key, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key reachable.  Null and empty texts have
    fingerprint zero and link like any other.  Repeated rows stay; an empty table
    gives an empty result; null keys never name a component unless all are null.
    """
    prints = docs.select(F.col(key).alias("id"), fingerprint_column(F.col(text), shingle).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    filed = variant_keys(distinct.select("fp"), distance)
    tasks = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    runs = filed.repartition(tasks, "slot", "key").sortWithinPartitions("slot", "key")
    links = runs.mapInArrow(lambda batches: _link_sorted(batches, distance), "a long, b long")
    linked = connected_components(links)
    groups = distinct.join(linked, distinct.fp == linked.node, "left").select(
        "fp",
        "first_id",
        F.col("component").isNotNull().alias("has_links"),
        F.coalesce("component", "fp").alias("component"),
        F.pmod(F.xxhash64("fp"), F.lit(SALTS)).cast("int").alias("salt"),
    )
    smallest = groups.where("has_links").groupBy("component").agg(F.min("first_id").alias("component_id"))
    # A component may hold a large share of all fingerprints, so they meet its smallest key in several tasks.
    salted = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    of_print = groups.join(salted, ["component", "salt"], "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(of_print, "fp").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
