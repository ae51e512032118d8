"""Stored results: partition-replacing writes and report snapshots.

Writes replace only the partitions present in the data (dynamic partition
overwrite), so a rerun of the same input rewrites the same partitions and
leaves the others alone: reruns and retries are idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.session import params_hash


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(rows: DataFrame, path: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Store report rows by ``report_date``, replacing every day of the range, and return the range as stored.

    Each day gets a marker row without an id, so a day that has become empty loses its old rows too.
    """
    spark, wanted = rows.sparkSession, rows.columns
    days = F.sequence(F.lit(first_day), F.lit(last_day))
    markers = spark.range(1).select(F.explode(days).alias("report_date"))
    overwrite_partitions(rows.unionByName(markers, allowMissingColumns=True), path, ["report_date"])
    kept = spark.read.option("basePath", path).parquet(path).where("id IS NOT NULL").withColumn("report_date", F.col("report_date").cast("date"))
    return kept.where(F.col("report_date").between(F.lit(first_day), F.lit(last_day))).select(*wanted)


def try_read(spark: SparkSession, path: str, base_path: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None where nothing or only an empty result was written; other errors are raised."""
    reader = spark.read
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def snapshot(
    spark: SparkSession,
    root: str,
    report_date,
    params: dict,
    compute: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Serve the stored result of (report_date, params) when a non-empty one exists, else compute and store it.

    Results live under ``root/report_date=<date>/params=<hash>``; a stored
    empty result is recomputed, and different parameters never share a
    stored result. With ``refresh`` the result is always computed anew and
    replaces the stored one, even by no rows.
    """
    key = params_hash(**params)
    part = f"{root}/report_date={report_date}/params={key}"
    stored = None if refresh else try_read(spark, part, root)
    if stored is None or stored.isEmpty():
        compute().write.mode("overwrite").parquet(part)
        stored = spark.read.option("basePath", root).parquet(part)
    return stored.withColumn("report_date", F.col("report_date").cast("date"))
