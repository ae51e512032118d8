"""Watch-list and taxonomy jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import sections, watchlists
from pestwatch.operators.versions import latest_where
from pestwatch.session import broadcast_if_small
from pestwatch.sources.tables import read_table


def watchlist_ids(spark: SparkSession, base: str, project_id: int = config.CA_WATCHLIST_PROJECT) -> DataFrame:
    return watchlists.ca_watchlist(read_table(spark, base, "project_responses"), project_id)


def us_watchlist_ids(spark: SparkSession, base: str) -> DataFrame:
    return watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_US_WATCHLIST)


def taxon_sections(spark: SparkSession, base: str, day=config.DEFAULT_DAY) -> DataFrame:
    """Section sizes of a day's CA watch-listed rows."""
    listed = broadcast_if_small(watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses")).withColumnRenamed("taxon_id", "_t"))
    rows = latest_where(
        read_table(spark, base, "observations"),
        lambda df: df.filter(C.posted_on(day)).join(listed, F.col("taxon.id") == F.col("_t"), "left_semi"),
    )
    group = F.col("taxon.iconic_taxon_name")
    return rows.groupBy(sections.section_no(group).alias("section_no"), sections.section_name(group).alias("section")).agg(
        F.count_distinct("id").alias("n_rows")
    )


def descendants(taxa: DataFrame, roots: DataFrame) -> DataFrame:
    """(root_id, taxon_id, depth): every taxon reached from a root by parent links, the root at depth 0.

    Breadth-first: each step joins the newest level to its children and keeps
    pairs not seen before, until a step adds nothing. The loop runs once per
    level of the tree; each level is written as a reliable checkpoint, so the
    lineage stays one step long and a lost executor recomputes one step only.
    """
    edges = taxa.filter(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("_parent"), F.col("taxon_id").alias("_child"))
    found = roots.select(F.col("taxon_id").alias("root_id"), F.col("taxon_id"), F.lit(0).alias("depth")).distinct().checkpoint()
    frontier = found
    while True:
        children = frontier.join(edges, frontier["taxon_id"] == edges["_parent"]).select(
            "root_id", F.col("_child").alias("taxon_id"), (F.col("depth") + 1).alias("depth")
        )
        new = children.join(found, ["root_id", "taxon_id"], "left_anti").dropDuplicates(["root_id", "taxon_id"]).checkpoint()
        if new.isEmpty():
            return found
        found = found.unionByName(new).checkpoint()
        frontier = new


def taxon_descendants(spark: SparkSession, base: str) -> DataFrame:
    roots = watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses"))
    return descendants(read_table(spark, base, "taxa"), roots).select("root_id", "taxon_id", F.col("depth").cast("int"))
