"""The daily watch-list report and its parts.

``full_report`` makes both legs; here are their printed columns, the US leg on
its own, the clean-up chain of a leg, and the status of every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import sections, watchlists
from pestwatch.operators.geocode import geocode_within
from pestwatch.operators.ordering import row_numbers
from pestwatch.operators.versions import LANDING_ORDER, dedupe_first, latest_where
from pestwatch.plans.full_report import full_report_rows
from pestwatch.session import broadcast_if_small, job_dir
from pestwatch.sources.tables import read_table
from pestwatch.sources.stored import replace_days


def report_order() -> list:
    """Order of rows inside a report section: province ('' first), then id."""
    return [F.col("province").asc(), F.col("id").asc()]


def place_and_keep(rows: DataFrame, places: DataFrame, countries=("ca", "us")) -> DataFrame:
    """Geocode by the smallest containing place, keep the given countries."""
    pts = rows.withColumn("lon", C.lon()).withColumn("lat", C.lat())
    placed = geocode_within(pts, places)
    return placed.filter(F.col("country").isin(list(countries))).drop("lon", "lat")


def with_sections(rows: DataFrame) -> DataFrame:
    group = F.col("taxon.iconic_taxon_name")
    return rows.withColumn("section_no", sections.section_no(group)).withColumn("section", sections.section_name(group))


def us_leg_placed(spark: SparkSession, base: str, first_day, last_day) -> DataFrame:
    """US-listed sightings posted on first_day..last_day in the US box, placed in Canada or the US, with sections."""
    ids = broadcast_if_small(
        watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST).withColumnRenamed("taxon_id", "_t")
    )

    def keep(df: DataFrame) -> DataFrame:
        cond = C.posted_between_days(first_day, last_day) & C.in_box(config.US_BOX)
        return df.filter(cond).join(ids, F.col("taxon.id") == F.col("_t"), "left_semi")

    rows = latest_where(read_table(spark, base, "observations"), keep).withColumn("report_date", C.posted_day())
    return with_sections(place_and_keep(rows, read_table(spark, base, "places")))


def us_leg_rows(spark: SparkSession, base: str, first_day, last_day) -> DataFrame:
    """The US leg's rows of first_day..last_day, numbered per report date and section."""
    return row_numbers(us_leg_placed(spark, base, first_day, last_day), ["report_date", "section"], report_order())


def us_leg_report(spark: SparkSession, base: str, report_date=config.DEFAULT_DAY) -> DataFrame:
    rows = us_leg_rows(spark, base, report_date, report_date)
    return rows.select("report_date", "section", "row_no", "id", "province", C.first_image().alias("first_image"))


def backfill_observation_reports(
    spark: SparkSession, base: str, first_day=config.SEASON_START, last_day=config.SEASON_END
) -> DataFrame:
    """US report rows of every day in a range, in one run; each day's stored rows are replaced, even by none."""
    rows = us_leg_rows(spark, base, first_day, last_day).select("report_date", "section", "row_no", "id", "province")
    return replace_days(rows, f"{job_dir(spark, 'us_report_days', base=base)}/rows", C.as_date(first_day), C.as_date(last_day))


def report_columns(rows: DataFrame) -> DataFrame:
    taxon = F.col("taxon")
    return rows.select(
        "report_date", "leg", "section_no", "section", "row_no", "id", "quality_grade",
        F.when(taxon.isNull(), "").otherwise(taxon["preferred_common_name"]).alias("name"),
        F.when(taxon.isNull(), "").otherwise(taxon["name"]).alias("name_alt"),
        "city", "province", "uri", C.first_image().alias("first_image"),
        C.posted_at().alias("posted_at"), F.col("observed_on").alias("observed_at"),
        F.col("user.login").alias("username"), F.col("taxon.iconic_taxon_name").alias("taxon_group"), "verdict",
    )


def titled_report(spark: SparkSession, base: str, first_day, last_day) -> DataFrame:
    """Both legs of a range of days as printed, with section titles."""
    prefix = F.when(F.col("leg") == "US", F.lit("US iconic_taxa: ")).otherwise(F.lit("iconic_taxa: "))
    return report_columns(full_report_rows(spark, base, first_day, last_day)).withColumn("title", F.concat(prefix, F.col("section")))


def ca_leg_report(spark: SparkSession, base: str, report_date=config.DEFAULT_DAY) -> DataFrame:
    """CA half of the daily report: one row per id with its verdict, numbered per section by province."""
    return titled_report(spark, base, report_date, report_date).where("leg = 'CA'").drop("title")


def observation_report(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Both legs of the report for the day before ``as_of``, with section titles."""
    day = C.as_date(as_of) - dt.timedelta(days=1)
    return titled_report(spark, base, day, day)


def clean_and_format(spark: SparkSession, base: str, day=config.DEFAULT_DAY) -> DataFrame:
    """Clean-up chain of a leg on raw landed rows: first arrival per id, placed, numbered by province."""
    listed = broadcast_if_small(watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses")).withColumnRenamed("taxon_id", "_t"))
    rows = read_table(spark, base, "observations").filter(C.posted_on(day)).join(listed, F.col("taxon.id") == F.col("_t"), "left_semi")
    first = dedupe_first(rows, list(LANDING_ORDER))
    placed = place_and_keep(first, read_table(spark, base, "places"))
    taxon = F.col("taxon")
    out = placed.select(
        "id",
        F.when(taxon.isNull(), "").otherwise(taxon["preferred_common_name"]).alias("name"),
        F.when(taxon.isNull(), "").otherwise(taxon["name"]).alias("name_alt"),
        "city", "province", "uri", C.first_image().alias("first_image"),
    )
    return row_numbers(out, [], report_order()).select("row_no", "id", "name", "name_alt", "city", "province", "uri", "first_image")


def report_status(spark: SparkSession, base: str, first_day=config.SEASON_START, last_day=config.SEASON_END) -> DataFrame:
    """Per report date and leg: listed ids, ids no place contains, and the run status."""
    from pestwatch.plans.stats import leg_rows

    rows = leg_rows(spark, base, C.posted_between_days(first_day, last_day)).select(
        "id", "leg", "geojson", C.posted_day().alias("report_date")
    )
    pts = rows.withColumn("lon", C.lon()).withColumn("lat", C.lat())
    placed = geocode_within(pts, read_table(spark, base, "places"))
    counts = placed.groupBy("report_date", "leg").agg(
        F.count_distinct("id").alias("n_listed"),
        F.count_distinct(F.when(F.col("place_id").isNull(), F.col("id"))).alias("n_unplaced"),
    )
    ca_n = watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses")).select(F.count(F.lit(1))).scalar()
    us_n = watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST).select(F.count(F.lit(1))).scalar()
    start, end = C.as_date(first_day), C.as_date(last_day)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date"))
    spine = days.select("report_date", F.explode(F.array(F.lit("CA"), F.lit("US"))).alias("leg"))
    out = spine.join(counts, ["report_date", "leg"], "left").fillna(0, ["n_listed", "n_unplaced"])
    list_size = F.when(F.col("leg") == "CA", ca_n).otherwise(us_n)
    status = F.when(list_size == 0, "no_watchlist").when(F.col("n_listed") == 0, "empty").otherwise("ok")
    return out.select("report_date", "leg", F.col("n_listed").cast("long"), F.col("n_unplaced").cast("long"), status.alias("status"))
