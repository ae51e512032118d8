"""Shared plumbing of the streams: the landed-record source and batch runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pestwatch.schemas import OBSERVATION


def landed_table_glob(base: str, name: str = "observations") -> str:
    """Stream source path of one landed table file.

    A file stream source reads folders or glob patterns; a one-character class
    turns the table's single file into a pattern that matches just that file.
    """
    return f"{base.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed observation files as a stream, with the declared record schema."""
    reader = spark.readStream.schema(OBSERVATION)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    The checkpoint records which files each batch read; a restarted run
    resumes after the last committed batch and replays an uncommitted one,
    which the idempotent handlers absorb.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
