"""The comment alert report.

Plan: latest versions posted in the look-back, insects, with comments, in
the CA box -> clean and match every comment -> keep hits -> geocode -> keep
Canada -> one row per observation, comment position and distinct term.
Matching runs before geocoding, so only observations with a hit are placed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import comments as CM
from pestwatch.operators import filters
from pestwatch.operators.geocode import geocode_within
from pestwatch.operators.versions import latest_where
from pestwatch.session import job_dir
from pestwatch.sources import stored
from pestwatch.sources.tables import read_table


def window_days(as_of, n_days: int = config.COMMENT_DAYS) -> tuple[dt.date, dt.date]:
    """The ``n_days`` days before ``as_of``: (as_of - n, as_of - 1)."""
    if n_days < 1:
        raise ValueError("the look-back needs at least one day")
    end = C.as_date(as_of)
    return end - dt.timedelta(days=n_days), end - dt.timedelta(days=1)


def screened(obs: DataFrame, first_day, last_day, group: str = config.COMMENT_GROUP) -> DataFrame:
    """Latest versions posted in the window, of the group, with comments, in the CA box."""

    def keep(df: DataFrame) -> DataFrame:
        df = filters.of_groups(df, [group])
        return filters.commented(df).filter(C.posted_between_days(first_day, last_day) & C.in_box(config.CA_BOX))

    return latest_where(obs, keep)


def in_canada(rows: DataFrame, places: DataFrame) -> DataFrame:
    pts = rows.withColumn("lon", C.lon()).withColumn("lat", C.lat())
    return geocode_within(pts, places).filter(F.col("country") == "ca")


def comment_hits(
    spark: SparkSession, base: str, first_day, last_day, terms: Sequence[str] = config.ALERT_TERMS,
    group: str = config.COMMENT_GROUP, keep: Sequence[str] = (),
) -> DataFrame:
    """(id, comment_pos, comment_id, term, flagged_comment, posted_day) for the window; with columns to ``keep``, also these and the place."""
    rows = screened(read_table(spark, base, "observations"), first_day, last_day, group)
    rows = rows.select("id", "comments", "geojson", C.posted_day().alias("posted_day"), *keep)
    hits = CM.flagged_hits(rows, terms)
    placed = in_canada(hits, read_table(spark, base, "places"))
    place = ("city", "province") if keep else ()
    return placed.select("id", "comment_pos", "comment_id", "term", "flagged_comment", "posted_day", *keep, *place)


def flagged_observations(spark: SparkSession, base: str, day="2024-04-10", terms: Sequence[str] = config.ALERT_TERMS) -> DataFrame:
    """One row per Canadian insect observation posted on ``day`` with a flagged comment."""
    rows = screened(read_table(spark, base, "observations"), day, day).select("id", "comments", "geojson")
    flagged = CM.with_flags(rows, terms).filter(F.size("flagged_comments") > 0)
    return in_canada(flagged, read_table(spark, base, "places")).select("id", "flagged_comments", "flagged_terms")


def comment_report_rows(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF, n_days: int = config.COMMENT_DAYS,
                        terms: Sequence[str] = config.ALERT_TERMS, group: str = config.COMMENT_GROUP) -> DataFrame:
    first, last = window_days(as_of, n_days)
    hits = comment_hits(spark, base, first, last, terms, group)
    return hits.select("id", "comment_pos", "term", "flagged_comment", "posted_day")


def stored_comment_report(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF, n_days: int = config.COMMENT_DAYS,
                          terms: Sequence[str] = config.ALERT_TERMS, group: str = config.COMMENT_GROUP,
                          refresh: bool = False) -> DataFrame:
    """The report for ``as_of``, served from its stored snapshot when a non-empty one exists, unless ``refresh`` is set."""
    params = {"base": base, "n_days": n_days, "terms": list(terms), "group": group}
    root = f"{job_dir(spark, 'comment_report_snapshots')}/results"
    return stored.snapshot(
        spark, root, C.as_date(as_of), params, lambda: comment_report_rows(spark, base, as_of, n_days, terms, group), refresh
    )


def comment_report(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Comment report for ``as_of``; the result is stored, and its status recorded ('empty' when no row)."""
    rows = stored_comment_report(spark, base, as_of, refresh=True)
    status = "ok" if not rows.isEmpty() else "empty"
    status_row = spark.createDataFrame(
        [(C.as_date(as_of), "comments", status)], "report_date date, report string, status string"
    )
    stored.overwrite_partitions(status_row, f"{job_dir(spark, 'run_status')}/status", ["report", "report_date"])
    return rows.select("id", "comment_pos", "term", "flagged_comment", "posted_day")


def report_snapshot(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return stored_comment_report(spark, base, as_of).select("report_date", "id", "comment_pos", "term")


def comment_report_backfill(
    spark: SparkSession, base: str, first_as_of="2024-03-08", last_as_of="2024-06-01", n_days: int = config.COMMENT_DAYS
) -> DataFrame:
    """Comment report rows of every as_of in a range, each over its own window, from one scan.

    A hit posted on day d belongs to the reports of as_of d+1 .. d+n.
    """
    first, _ = window_days(first_as_of, n_days)
    _, last = window_days(last_as_of, n_days)
    hits = comment_hits(spark, base, first, last)
    lo, hi = C.as_date(first_as_of), C.as_date(last_as_of)
    spread = hits.select(
        F.explode(F.sequence(F.date_add("posted_day", 1), F.date_add("posted_day", n_days))).alias("as_of"),
        "id", "comment_pos", "term",
    )
    return spread.filter(F.col("as_of").between(F.lit(lo), F.lit(hi)))
