"""Chat formatting from event logs.

A conversation arrives as events: complete messages, streamed deltas, edits and
regenerations.  Events are dealt by conversation and sorted, folded into final
messages one at a time, and rendered as

    <s>[INST] role [/INST]text</s>

Control strings inside roles and texts get a backslash after their first
character, which reading back removes, so any text survives unchanged.  Only the
current message is held in memory, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)
RENDERED = "turn long, role string, formatted string, text_start long, text_length long, in_loss boolean"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def fold_events(events: Iterator[tuple]) -> Iterator[tuple]:
    """Final messages ``(conversation, role, text)`` from sorted events
    ``(conversation, turn, kind, role, text)``.

    ``message`` (or null) starts a message, ``delta`` adds to it, ``edit`` replaces its
    text and ``regenerate`` empties it for the deltas that follow.  An event of a turn
    that has no message yet starts one.
    """
    now, role, parts = None, "", []
    for conversation, turn, kind, by, text in events:
        if now != (conversation, turn) or kind in (None, "message"):
            if now is not None:
                yield now[0], role, "".join(parts)
            now, role, parts = (conversation, turn), by or "", []
        if kind in ("edit", "regenerate"):
            parts = []
        if kind != "regenerate":
            parts.append(text or "")
    if now is not None:
        yield now[0], role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``chars`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str))
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _render(messages: Iterator[tuple], trained: str) -> Iterator[tuple]:
    for conversation, turns in groupby(messages, key=lambda m: m[0]):
        for turn, (_, role, text) in enumerate(turns):
            head, body = f"<s>[INST] {escape(role)} [/INST]", escape(text)
            yield conversation, turn, role, f"{head}{body}</s>", len(head), len(body), role == trained


def format_conversations(
    log: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    sequence: str | None = None, kind: str | None = None, trained: str = "assistant",
) -> DataFrame:
    """Render an event log: one row per final message, conversations in one piece and in order.

    Columns: the key, ``turn`` (from 0), ``role``, ``formatted`` and the span of the text
    within it, which the loss covers if ``in_loss``.  Without ``kind`` every row is a
    complete message; repeated rows are repeated messages.  Null turns come first,
    null roles and texts count as empty.  Equal positions are ordered by role and text.
    """
    at = lambda name: F.col(name) if name else F.lit(None).cast("string")
    events = log.select(F.col(key), F.col(turn).alias("_turn"), at(kind).alias("_kind"), F.col(role).alias("_role"), F.col(text).alias("_text"), at(sequence).alias("_sequence"))
    tasks = max(1, int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    events = events.repartition(tasks, key).sortWithinPartitions(key, "_turn", "_sequence", "_role", "_text").drop("_sequence")
    conversation = log.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.int64() if conversation == "bigint" else pa.int32() if conversation == "int" else pa.string()
        kinds = [ids, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
        names = [key, "turn", "role", "formatted", "text_start", "text_length", "in_loss"]
        yield from _batches(_render(fold_events(_rows(batches)), trained), pa.schema(list(zip(names, kinds, strict=True))))

    return events.mapInArrow(run, f"`{key}` {conversation}, {RENDERED}")


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, pieces in groupby(rows, key=lambda r: r[0]):
        turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, formatted, start, length, in_loss in pieces:
            for role, text in TURN.findall(formatted):
                turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                n += 1
            if in_loss:
                learned = unescape(formatted[start : start + length])
                loss.update(learned.encode())
                loss_chars += len(learned)
            chars += len(formatted)
        yield conversation, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Digest each conversation from the output of ``format_conversations``.

    ``turns_sha256`` covers role, newline, text, newline of every turn, ``loss_sha256``
    all text under the loss mask; both are taken from the rendered text, unescaped.
    """
    conversation = formatted.schema[key].dataType
    columns = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.int64() if conversation.simpleString() == "bigint" else pa.int32() if conversation.simpleString() == "int" else pa.string()
        yield from _batches(_digest(_rows(batches)), pa.schema([(key, ids), *columns.items()]))

    schema = f"`{key}` {conversation.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(key, "formatted", "text_start", "text_length", "in_loss").mapInArrow(run, schema)
