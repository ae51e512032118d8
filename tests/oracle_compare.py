"""Compare a job's rows with its DuckDB oracle over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "pestwatch" / "plans" / "sql"
TABLES = ("observations", "fetch_requests", "photo_files", "photo_scores", "photo_truth", "places", "taxa",
          "project_responses", "species_roles", "recipients")
JOB_MODULES = (
    "pestwatch.plans.records", "pestwatch.plans.landings", "pestwatch.plans.taxa", "pestwatch.plans.photo_screening",
    "pestwatch.plans.photo_scoring", "pestwatch.plans.stats", "pestwatch.plans.reports", "pestwatch.plans.comment_report",
    "pestwatch.plans.mails", "pestwatch.plans.model_quality",
    "pestwatch.plans.ingest", "pestwatch.plans.surveillance", "pestwatch.streaming.ingest", "pestwatch.streaming.daily_report",
    "pestwatch.streaming.comment_alerts",
)


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name: str):
    for mod in JOB_MODULES:
        fn = getattr(importlib.import_module(mod), name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def oracle_rows(base: str, name: str, sql: str | None = None) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.sql(sql if sql is not None else (SQL_DIR / f"{name}.sql").read_text())
    cols = list(rel.columns)
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def spark_rows(spark, base: str, name: str, fn=None) -> tuple[list[str], Counter]:
    df = (fn or job(name))(spark, base)
    return list(df.columns), Counter(tuple(norm(x) for x in r) for r in df.collect())


def compare(spark, base: str, name: str, fn=None, sql: str | None = None) -> str | None:
    """None when equal, else a short description of the difference."""
    ocols, orows = oracle_rows(base, name, sql)
    scols, srows = spark_rows(spark, base, name, fn)
    if ocols != scols:
        return f"columns differ: oracle {ocols} spark {scols}"
    if orows != srows:
        missing = list((orows - srows).elements())[:3]
        extra = list((srows - orows).elements())[:3]
        return f"rows differ: oracle {sum(orows.values())} spark {sum(srows.values())}; missing {missing}; extra {extra}"
    return None
