"""Landed versions of observations.

An observation lands again on every re-fetch, and some pages were delivered
twice. The current state of an observation is its latest landed version:
latest ``fetched_at``, ties broken by the highest ``request_id``, ``page``
and ``position``. Rows equal in (request_id, page, position) are copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDING_ORDER = ("fetched_at", "request_id", "page", "position")
SLOT = ("request_id", "page", "position")


def landing_key() -> Column:
    return F.struct(*LANDING_ORDER)


def latest_versions(obs: DataFrame) -> DataFrame:
    """Latest landed version of every id, one row per id.

    Planned as a per-id top-1 window: Spark inserts a partial group limit
    before the shuffle on ``id`` (map-side de-duplication), and columns that
    callers do not use are pruned below the window.
    """
    order = [F.col(c).desc() for c in LANDING_ORDER]
    w = Window.partitionBy("id").orderBy(*order)
    return obs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_where(obs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Latest versions that satisfy a row filter, reading wide columns of matching rows only.

    ``keep`` must judge each row on its own values (filters, semi-joins). Its
    predicates reach the scan, the landing keys of the candidate ids are
    gathered from a narrow projection, and a candidate survives only if it is
    the latest version of its id. The result equals
    ``keep(latest_versions(obs))`` without shuffling every wide row.
    """
    candidates = keep(obs)
    keys = obs.select("id", *LANDING_ORDER).join(candidates.select("id"), "id", "left_semi")
    latest = keys.groupBy("id").agg(F.max(landing_key()).alias("_latest"))
    return (
        candidates.join(latest, "id")
        .filter(landing_key() == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates(["id"])
    )


def distinct_landings(obs: DataFrame) -> DataFrame:
    """One row per landed slot: repeated deliveries of a page count once."""
    return obs.dropDuplicates(list(SLOT))


def dedupe_first(rows: DataFrame, order: list[str]) -> DataFrame:
    """One row per id: the one with the smallest ``order`` tuple.

    Deterministic, so de-duplicating the output again changes nothing.
    """
    w = Window.partitionBy("id").orderBy(*[F.col(c).asc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
