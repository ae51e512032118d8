"""Surveillance summaries for the early-warning desk beyond the two daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import watchlists
from pestwatch.operators.versions import latest_where
from pestwatch.plans.photo_screening import photo_rows
from pestwatch.plans.reports import place_and_keep
from pestwatch.session import broadcast_if_small
from pestwatch.sources.tables import read_table


def listed_taxa(spark: SparkSession, base: str) -> DataFrame:
    """Every taxon id on the Canadian or the US watch list, or listed as a look-alike."""
    roles = read_table(spark, base, "species_roles")
    ca = watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses"))
    us = watchlists.listed_ids(roles, config.LIST_US_WATCHLIST)
    alike = watchlists.listed_ids(roles, config.LIST_LOOKALIKES)
    return ca.unionByName(us).unionByName(alike).distinct()


def placed_listed_sightings(spark: SparkSession, base: str) -> DataFrame:
    """Latest versions of CA- or US-watch-listed taxa with a posting time, placed in Canada or the US."""
    listed = broadcast_if_small(
        watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses"))
        .unionByName(watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST))
        .distinct()
        .withColumnRenamed("taxon_id", "_t")
    )
    rows = latest_where(
        read_table(spark, base, "observations"),
        lambda df: df.filter(C.posted_at().isNotNull()).join(listed, F.col("taxon.id") == F.col("_t"), "left_semi"),
    )
    return place_and_keep(rows.select("id", "taxon", "geojson", "created_at", "created_at_details"), read_table(spark, base, "places"))


def first_sightings_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Per watch-listed taxon and province (Canada and the US): the first posted sighting and how many there are.

    A new (taxon, province) pair is the early-warning signal: a listed species showing up somewhere it had not been
    seen. Grouping uses partial aggregation, so a common taxon in one province is folded map-side.
    """
    placed = placed_listed_sightings(spark, base)
    posted = C.posted_at()
    return placed.groupBy(F.col("taxon.id").alias("taxon_id"), "country", "province").agg(
        F.min(posted).alias("first_posted_at"),
        F.min_by("id", F.struct(posted, F.col("id"))).alias("first_id"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def scoring_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Per posting day: downloaded photos of listed or look-alike observations that have no model output yet."""
    listed = broadcast_if_small(listed_taxa(spark, base).withColumnRenamed("taxon_id", "_t"))
    rows = latest_where(
        read_table(spark, base, "observations"),
        lambda df: df.join(listed, F.col("taxon.id") == F.col("_t"), "left_semi"),
    )
    photos = photo_rows(rows.select("id", "photos", "created_at", "created_at_details")).join(
        rows.select("id", C.posted_day().alias("posted_day")), "id"
    ).filter(F.col("url").isNotNull())
    downloaded = read_table(spark, base, "photo_files").filter((F.col("http_status") == 200) & F.col("content").isNotNull())
    scored = read_table(spark, base, "photo_scores").filter(F.size("logits") > 0)
    waiting = photos.join(downloaded.select("url"), "url", "left_semi").join(scored.select("url"), "url", "left_anti")
    return waiting.groupBy("posted_day").agg(F.count_distinct("url").alias("n_photos"), F.count_distinct("id").alias("n_obs"))


def province_spread_alerts(
    spark: SparkSession, base: str, first_day=config.SEASON_START, last_day=config.SEASON_END
) -> DataFrame:
    """One row per posting day of first_day..last_day and (taxon, country, province) pair first seen on that day.

    "First seen" looks at the whole history, so a pair already seen before ``first_day`` never alerts. Rows carry
    the pair's first sighting and how many sightings of the pair were posted on its first day. Sightings are folded
    per (pair, day) map-side before the shuffle, then reduced to each pair's earliest day, so a pair seen very often
    costs one row per day and partition, never one task holding all of its sightings.
    """
    placed = placed_listed_sightings(spark, base)
    posted = C.posted_at()
    first_key = F.struct(posted.alias("posted_at"), F.col("id").alias("id"))
    pair = [F.col("taxon.id").alias("taxon_id"), "country", "province"]
    per_day = placed.groupBy(*pair, C.posted_day().alias("posted_day")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min(first_key).alias("first"),
        F.min_by(F.col("taxon.name"), first_key).alias("taxon_name"),
    )
    day_key = F.struct("posted_day", "n_obs", "first", "taxon_name")
    firsts = per_day.groupBy("taxon_id", "country", "province").agg(F.min_by(day_key, F.col("posted_day")).alias("d"))
    lo, hi = C.as_date(first_day), C.as_date(last_day)
    return firsts.filter(F.col("d.posted_day").between(F.lit(lo), F.lit(hi))).select(
        F.col("d.posted_day").alias("alert_day"),
        "taxon_id",
        F.col("d.taxon_name").alias("taxon_name"),
        "country",
        "province",
        F.col("d.first.id").alias("first_id"),
        F.col("d.first.posted_at").alias("first_posted_at"),
        F.col("d.n_obs").alias("n_obs"),
    )
