"""Building small audit tables in tests."""

from datetime import datetime, timezone

from auditlens.sources.audit import AUDIT_SCHEMA


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def events(spark, rows):
    """Audit rows from tuples (id, date_time, groups[, dataset[, client[, username]]])."""
    full = []
    for r in rows:
        id_, ts, groups = r[0], r[1], r[2]
        dataset = r[3] if len(r) > 3 else "birth"
        client = r[4] if len(r) > 4 else "web-ui"
        username = r[5] if len(r) > 5 else f"user{id_ % 7}"
        full.append((id_, ts, username, client, f"/details/{id_}", groups, "lookup", dataset))
    return spark.createDataFrame(full, AUDIT_SCHEMA)
