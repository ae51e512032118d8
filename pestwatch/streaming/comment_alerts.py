"""Emit each alert-term hit on a Canadian insect observation once, as comments land.

A landed row is considered while it is within the look-back: fetched at
most seven days after its posting time; later rows are dropped. Every
micro-batch stores its hits, and a reader folds them by (id, comment_id, term),
so versions that land again show no hit twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import comments as CM
from pestwatch.operators import filters
from pestwatch.plans.comment_report import in_canada
from pestwatch.session import job_dir
from pestwatch.sources.batches import read_batches, write_batch
from pestwatch.sources.tables import read_table
from pestwatch.streaming.common import landed_stream, landed_table_glob, run_available

HIT = ("id", "comment_id", "term")
LOOK_BACK_MICROS = config.COMMENT_DAYS * C.MICROS_PER_DAY


def considered_hits(rows: DataFrame, places: DataFrame) -> DataFrame:
    """(id, comment_id, term, fetched_at) of rows inside the look-back that pass the report's screens."""
    in_time = F.unix_micros(F.col("fetched_at")) <= F.unix_micros(C.posted_at()) + F.lit(LOOK_BACK_MICROS)
    screened = filters.commented(filters.of_groups(rows, [config.COMMENT_GROUP])).filter(in_time & C.in_box(config.CA_BOX))
    hits = CM.flagged_hits(screened.select("id", "comments", "geojson", "fetched_at"))
    return in_canada(hits, places).select("id", "comment_id", "term", "fetched_at")


def comment_alert_stream(spark: SparkSession, base: str, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    places = read_table(spark, base, "places")

    def handle(rows: DataFrame, batch: int) -> None:
        hits = considered_hits(rows, places).groupBy(*HIT).agg(F.min("fetched_at").alias("fetched_at"))
        write_batch(hits, f"{root}/hits", batch)

    run_available(landed_stream(spark, source, max_files_per_trigger), handle, f"{root}/checkpoint")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every hit once, with the earliest fetch that showed it."""
    hits = read_batches(spark, f"{root}/hits", "id long, comment_id long, term string, fetched_at timestamp")
    return hits.groupBy(*HIT).agg(F.min("fetched_at").alias("first_fetch"))


def stream_comment_alerts(spark: SparkSession, base: str) -> DataFrame:
    root = job_dir(spark, "stream_comment_alerts", base=base)
    comment_alert_stream(spark, base, landed_table_glob(base), root)
    return read_alerts(spark, root)
