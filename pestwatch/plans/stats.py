"""Monitoring statistics: delays, observers and daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import comments as CM
from pestwatch.operators import sections, watchlists
from pestwatch.operators.versions import latest_versions, latest_where
from pestwatch.plans.records import located
from pestwatch.session import broadcast_if_small
from pestwatch.sources.tables import read_table

QUANTILE_ACCURACY = 10_000


def group_label():
    return F.coalesce(F.col("taxon.iconic_taxon_name"), F.lit("none"))


def posting_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50/90/99 % quantiles of posting and landing delays (hours) per taxon group.

    percentile_approx merges sketches, so even a group holding a third of
    all rows is aggregated map-side first.
    """
    rows = latest_versions(read_table(spark, base, "observations")).select(
        group_label().alias("group"),
        C.hours_between(C.posted_at(), F.col("observed_on")).alias("posting_delay_h"),
        C.hours_between(F.col("fetched_at"), C.posted_at()).alias("landing_delay_h"),
    )
    long = rows.select(
        "group",
        F.explode(
            F.array(
                F.struct(F.lit("posting_delay_h").alias("measure"), F.col("posting_delay_h").alias("v")),
                F.struct(F.lit("landing_delay_h").alias("measure"), F.col("landing_delay_h").alias("v")),
            )
        ).alias("m"),
    ).select("group", "m.measure", "m.v").filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = long.groupBy("group", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("group", "measure", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_daily_observers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct observers and exact distinct observations per posting day and group."""
    obs = read_table(spark, base, "observations")
    rows = obs.select(C.posted_day().alias("posted_day"), group_label().alias("group"), F.col("user.id").alias("user_id"), "id")
    rows = rows.filter(F.col("posted_day").isNotNull())
    # Apart, since together each distinct observation would carry a sketch through the shuffle.
    observers = rows.groupBy("posted_day", "group").agg(F.approx_count_distinct("user_id", rsd).alias("n_observers"))
    counts = rows.groupBy("posted_day", "group").agg(F.count_distinct("id").alias("n_rows"))
    return observers.join(counts, ["posted_day", "group"])


def leg_rows(spark: SparkSession, base: str, extra_filter=None) -> DataFrame:
    """Latest versions on a leg's list inside the leg's box, with a ``leg`` column; an id may be in both legs."""
    ca = watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses")).select(F.lit("CA").alias("_leg"), "taxon_id")
    us = watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST).select(
        F.lit("US").alias("_leg"), "taxon_id"
    )
    legs = broadcast_if_small(ca.unionByName(us).withColumnRenamed("taxon_id", "_t"))
    in_leg = (
        (F.col("_leg") == "CA") & C.in_box(config.CA_BOX)
    ) | ((F.col("_leg") == "US") & C.in_box(config.US_BOX))

    def keep(df: DataFrame) -> DataFrame:
        if extra_filter is not None:
            df = df.filter(extra_filter)
        return df.join(legs, F.col("taxon.id") == F.col("_t"), "left_semi")

    rows = latest_where(read_table(spark, base, "observations"), keep)
    return rows.join(legs, F.col("taxon.id") == F.col("_t")).filter(in_leg).withColumnRenamed("_leg", "leg").drop("_t")


def daily_watchlist_counts(spark: SparkSession, base: str) -> DataFrame:
    rows = leg_rows(spark, base).select("id", "leg", "geojson", "taxon", C.posted_day().alias("posted_day"))
    placed = located(rows, read_table(spark, base, "places"))
    group = F.col("taxon.iconic_taxon_name")
    return placed.groupBy(
        "posted_day", "leg", sections.section_name(group).alias("section"), F.coalesce(F.col("province"), F.lit("")).alias("province")
    ).agg(F.count_distinct("id").alias("n_obs"))


def term_alert_counts(spark: SparkSession, base: str, terms: Sequence[str] = config.ALERT_TERMS) -> DataFrame:
    """Per posting day and term: comments with at least one match of it, and their observations."""
    hits = CM.latest_term_hits(read_table(spark, base, "observations"), terms, C.posted_day().alias("posted_day"))
    found = hits.where(F.col("posted_day").isNotNull()).select("posted_day", "id", F.explode(F.array_distinct("terms")).alias("term"))
    return found.groupBy("posted_day", "term").agg(F.count(F.lit(1)).alias("n_comments"), F.count_distinct("id").alias("n_obs"))
