"""Removing personal data from old events while reports still add up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import timezones as TZ
from auditlens.sources.audit import AUDIT_COLUMNS, distinct_events

BLOCK = 64  # bytes that SHA-256 reads at a time


def keyed_hash(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of the text under ``secret`` (at most 64 bytes), in hex."""
    if not 16 <= len(secret) <= BLOCK:
        raise ValueError("the secret must have 16 to 64 bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymise(df: DataFrame, cutoff: datetime | str, secret: bytes) -> DataFrame:
    """All events; those before ``cutoff`` get a pseudonym for their username and a shortened uri.

    The same secret gives an account the same pseudonym in every run, and without it
    pseudonyms can't be worked out from usernames.  Record numbers and search terms are cut
    off: what follows ``/details/``, or the first ``?``.
    """
    old = F.col("date_time") < F.lit(TZ.as_instant(cutoff))
    short = F.when(F.col("uri").startswith("/details/"), "/details/").otherwise(F.substring_index("uri", "?", 1))
    changed = {"username": F.concat(F.lit("account-"), keyed_hash(F.col("username"), secret)), "uri": short}
    return distinct_events(df.select(*AUDIT_COLUMNS)).withColumns({c: F.when(old, new).otherwise(F.col(c)) for c, new in changed.items()})
