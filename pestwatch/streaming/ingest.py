"""Streaming ingest of landed records into the observation table, exactly once.

Each micro-batch is a batch of the table and of its rejects. One that is
replayed after a stop replaces itself, so nothing is lost or doubled, and an
older version never stands in for a newer one, as readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.functions import columns as C
from pestwatch.plans.ingest import current_state, load_batch
from pestwatch.session import job_dir
from pestwatch.streaming.common import landed_stream, landed_table_glob, run_available


def ingest_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over ``source`` until all landed files are processed."""
    stream = landed_stream(spark, source, max_files_per_trigger)
    run_available(stream, lambda rows, batch: load_batch(rows, root, batch), f"{root}/checkpoint")


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    return current_state(spark, root).select(
        "id", "fetched_at", "quality_grade", F.col("taxon.id").alias("taxon_id"),
        C.n_values(F.col("comments")).cast("int").alias("n_comments"),
    )


def stream_ingest_observations(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed observations into the current-state table and return it."""
    source = landed_table_glob(base)
    root = job_dir(spark, "stream_ingest", base=base)
    ingest_stream(spark, source, root)
    return current_rows(spark, root)
