"""Keep the per-day US watch-list report current as records land.

Each micro-batch adds its rows to an observation table, finds the posting days
it touches (those of all versions of its ids, so also the days that they have
left) and computes the reports of just those days anew, replacing them. Every
touched day is written with a marker row, so a day that became empty is
replaced too; readers drop the markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import watchlists
from pestwatch.operators.ordering import row_numbers
from pestwatch.operators.versions import latest_where
from pestwatch.plans.reports import place_and_keep, report_order, with_sections
from pestwatch.session import broadcast_if_small, job_dir
from pestwatch.sources import batches, stored
from pestwatch.sources.tables import read_table
from pestwatch.streaming.common import landed_stream, landed_table_glob, run_available


def day_report(landed: DataFrame, days: DataFrame, us_ids: DataFrame, places: DataFrame) -> DataFrame:
    """US report rows of the given days from all landed versions, plus one marker row per day."""
    days, listed = broadcast_if_small(days), broadcast_if_small(us_ids.withColumnRenamed("taxon_id", "_t"))

    def keep(rows: DataFrame) -> DataFrame:
        rows = rows.join(days, "posted_day", "left_semi").filter(C.in_box(config.US_BOX))
        return rows.join(listed, F.col("taxon.id") == F.col("_t"), "left_semi")

    placed = place_and_keep(latest_where(landed, keep).withColumn("report_date", F.col("posted_day")), places)
    numbered = row_numbers(with_sections(placed), ["report_date", "section"], report_order())
    report = numbered.select("report_date", "section", "row_no", "id", "province")
    return report.unionByName(days.select(F.col("posted_day").alias("report_date")), allowMissingColumns=True)


def daily_report_stream(spark: SparkSession, base: str, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    us_ids = watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST)
    places = read_table(spark, base, "places")

    def handle(rows: DataFrame, batch: int) -> None:
        batches.add_observations(rows, f"{root}/records", batch)
        landed = batches.read_observations(spark, f"{root}/records")
        ids = landed.where(F.col("batch") == batch).select("id")
        days = landed.join(ids, "id", "left_semi").where("posted_day IS NOT NULL").select("posted_day").distinct()
        stored.overwrite_partitions(day_report(landed, days, us_ids, places), f"{root}/report", ["report_date"])

    run_available(landed_stream(spark, source, max_files_per_trigger), handle, f"{root}/checkpoint")


def read_report(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/report"
    rows = spark.read.option("basePath", path).parquet(path).filter(F.col("id").isNotNull())
    return rows.select(F.col("report_date").cast("date"), "section", "row_no", "id", "province")


def stream_daily_report(spark: SparkSession, base: str) -> DataFrame:
    root = job_dir(spark, "stream_daily_report", base=base)
    daily_report_stream(spark, base, landed_table_glob(base), root)
    return read_report(spark, root)
