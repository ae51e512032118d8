"""Observation filters: taxa, names, groups, posting time, area and comments.

Each takes and returns a DataFrame of observation records, so they compose
with ``DataFrame.transform`` and push their predicates to the scan where
the predicate is on plain or struct columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestwatch.config import Box
from pestwatch.functions.columns import in_box, posted_at, utc_instant


# Longest watch list folded into a literal array; longer lists take the join path.
MAX_INLINE_IDS = 100_000


def of_taxa(obs: DataFrame, taxon_ids: DataFrame, max_inline: int = MAX_INLINE_IDS) -> DataFrame:
    """Rows whose taxon or one of its ancestors is listed; adds ``matched_by``.

    ``taxon_ids`` is a one-column frame of ids, a watch list. A list proven
    short by a bounded count is folded into one array by a scalar subquery
    that runs once, so each row is tested locally with no join. A longer
    list (a whole clade's descendants, say) never passes through the driver:
    see ``of_taxa_joined``. An empty list gives no rows.
    """
    listed = taxon_ids.select(F.col("taxon_id").cast("bigint").alias("taxon_id")).filter(F.col("taxon_id").isNotNull())
    if listed.limit(max_inline + 1).count() > max_inline:
        return of_taxa_joined(obs, listed)
    ids = F.coalesce(listed.select(F.collect_set("taxon_id")).scalar(), F.array().cast("array<bigint>"))
    self_hit = F.coalesce(F.array_contains(ids, F.col("taxon.id")), F.lit(False))
    ancestors = F.coalesce(F.col("taxon.ancestor_ids"), F.array().cast("array<bigint>"))
    anc_hit = F.coalesce(F.arrays_overlap(ids, ancestors), F.lit(False))
    return obs.filter(F.col("taxon").isNotNull() & (self_hit | anc_hit)).withColumn(
        "matched_by", F.when(self_hit, F.lit("self")).otherwise(F.lit("ancestor"))
    )


def of_taxa_joined(obs: DataFrame, listed: DataFrame) -> DataFrame:
    """``of_taxa`` for lists of any length, with equi-joins only.

    Many observations share one lineage (taxon id and ancestor list), so the
    lineages are made distinct first (partial aggregation folds a common
    taxon map-side), each lineage is exploded to its ids and joined with the
    list, and the per-lineage decision is joined back to the observations.
    """
    empty = F.array().cast("array<bigint>")
    tid, anc = F.col("taxon.id"), F.coalesce(F.col("taxon.ancestor_ids"), empty)
    lineages = obs.filter(F.col("taxon").isNotNull()).select(tid.alias("_tid"), anc.alias("_anc")).distinct()
    ids = lineages.select("_tid", "_anc", F.explode(F.array_union(F.array(F.col("_tid")), F.col("_anc"))).alias("_x"))
    hits = (
        ids.join(listed.distinct().withColumnRenamed("taxon_id", "_x"), "_x")
        .groupBy("_tid", "_anc")
        .agg(F.max(F.coalesce(F.col("_x") == F.col("_tid"), F.lit(False))).alias("_self"))
    )
    cond = tid.eqNullSafe(F.col("_tid")) & (anc == F.col("_anc"))
    return (
        obs.filter(F.col("taxon").isNotNull())
        .join(hits, cond, "inner")
        .withColumn("matched_by", F.when(F.col("_self"), F.lit("self")).otherwise(F.lit("ancestor")))
        .drop("_tid", "_anc", "_self")
    )


def of_groups(obs: DataFrame, groups: Sequence[str]) -> DataFrame:
    lowered = [g.lower() for g in groups]
    return obs.filter(F.lower(F.col("taxon.iconic_taxon_name")).isin(lowered))


def posted_between(obs: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Rows posted in [date_from, date_to]; a missing bound is open."""
    if date_from is None and date_to is None:
        return obs
    t = posted_at()
    cond = t.isNotNull()
    if date_from is not None:
        cond = cond & (t >= utc_instant(date_from))
    if date_to is not None:
        cond = cond & (t <= utc_instant(date_to))
    return obs.filter(cond)


def in_area(obs: DataFrame, box: Box | None) -> DataFrame:
    return obs if box is None else obs.filter(in_box(box))


def commented(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("comments_count") > 0)
