"""Compare a job's result with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from auditlens.jobs import accounts, events, feed, groups, history, hourly, quality, usage
SQL_DIR = Path(__file__).resolve().parent.parent / "auditlens" / "jobs"
TABLES = ("audit_log", "audit_feed", "report_requests", "dataset_catalog")


def reference_sql(name: str) -> str | None:
    p = SQL_DIR / f"{name}.sql"
    return p.read_text() if p.exists() else None


def run_reference(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.number):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def _is_missing(x) -> bool:
    if isinstance(x, (list, dict, tuple)) or hasattr(x, "tolist"):
        return False
    return bool(pd.isna(x))


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str], date_columns=()) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for c, x in zip(columns, rec):
            if _is_missing(x):
                x = None
            elif c in date_columns and isinstance(x, (pd.Timestamp, dt.datetime)):
                x = x.date()
            row.append(_norm(x))
        out.append(tuple(row))
    return out


def compare(spark_df, reference: pd.DataFrame) -> str | None:
    """None if equal as multisets of rows, else a short description of the difference."""
    cols = spark_df.columns
    if list(reference.columns) != cols:
        return f"columns differ: {cols} vs {list(reference.columns)}"
    a = sorted(rows_of_spark(spark_df), key=repr)
    dates = {f.name for f in spark_df.schema.fields if f.dataType.simpleString() == "date"}
    b = sorted(rows_of_pandas(reference, cols, dates), key=repr)
    if a == b:
        return None
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [x for x in a if repr(x) not in sb][:3]
    only_b = [x for x in b if repr(x) not in sa][:3]
    return f"{len(a)} vs {len(b)} rows; only in job: {only_a}; only in reference: {only_b}"
