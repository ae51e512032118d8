"""Comment operators: cleaning, lexicon matching and flagging.

All of them work inside each observation row with array functions, so
none needs a shuffle beyond that of finding an observation's latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions.columns import hours_between, posted_at
from pestwatch.functions.text import clean_text, find_terms
from pestwatch.operators.versions import LANDING_ORDER, latest_versions


def comment_rows(obs: DataFrame, *keep: str) -> DataFrame:
    """One row per landed comment: (id, pos, comment_id, body, comment_at, *keep)."""
    exploded = obs.select("id", *keep, posted_at().alias("_posted_at"), F.posexplode("comments").alias("pos", "c"))
    return exploded.select(
        "id",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.id").alias("comment_id"),
        F.col("c.body").alias("body"),
        F.col("c.created_at").alias("comment_at"),
        *keep,
        "_posted_at",
    )


def comments_with_lag(obs: DataFrame) -> DataFrame:
    """Comments with taxon and the hours between posting and commenting."""
    rows = comment_rows(obs.withColumn("taxon_id", F.col("taxon.id")), "taxon_id")
    return rows.select(
        "id", "pos", "comment_id", "body", "comment_at", "taxon_id",
        hours_between(F.col("comment_at"), F.col("_posted_at")).alias("lag_hours"),
    )


def cleaned_comments(obs: DataFrame) -> DataFrame:
    """(id, pos, comment_id, cleaned) for every comment; a null body stays null."""
    rows = comment_rows(obs)
    return rows.select("id", "pos", "comment_id", clean_text(F.col("body")).alias("cleaned"))


def scored_comments(terms: Sequence[str] = config.ALERT_TERMS):
    """Per comment of the row: struct(pos, comment_id, text, terms), in comment order."""
    comments = F.coalesce(F.col("comments"), F.array().cast("array<struct<id:bigint,body:string,created_at:timestamp>>"))

    def one(c, i):
        text = clean_text(c["body"])
        return F.struct(i.alias("pos"), c["id"].alias("comment_id"), text.alias("text"), find_terms(text, terms).alias("terms"))

    return F.transform(comments, lambda c, i: one(c, i))


def latest_term_hits(landed: DataFrame, terms: Sequence[str] = config.ALERT_TERMS, *keep: Column) -> DataFrame:
    """(id, pos, terms, *keep): the comments with a match in the latest version of each observation, with all matches in order.

    Comments are searched before versions are compared, so that no comment text is shuffled.
    """
    hits = F.filter(scored_comments(terms), lambda s: F.size(s["terms"]) > 0)
    found = F.transform(hits, lambda s: F.struct(s["pos"].cast("int").alias("pos"), s["terms"].alias("terms")))
    latest = latest_versions(landed.select("id", *LANDING_ORDER, found.alias("_hits"), *keep))
    return latest.select("*", F.inline("_hits")).drop("_hits", *LANDING_ORDER)


def with_flags(obs: DataFrame, terms: Sequence[str] = config.ALERT_TERMS) -> DataFrame:
    """Add flagged_comments (cleaned comments with a match, in order) and flagged_terms (distinct, sorted)."""
    hits = F.filter(scored_comments(terms), lambda s: F.size(s["terms"]) > 0)
    return (
        obs.withColumn("_hits", hits)
        .withColumn("flagged_comments", F.transform("_hits", lambda s: s["text"]))
        .withColumn("flagged_terms", F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda s: s["terms"])))))
        .drop("_hits")
    )


def flagged_hits(obs: DataFrame, terms: Sequence[str] = config.ALERT_TERMS) -> DataFrame:
    """One row per observation, comment position and distinct term of that comment.

    Carries every input column plus comment_pos, comment_id, term and flagged_comment.
    """
    hits = F.filter(scored_comments(terms), lambda s: F.size(s["terms"]) > 0)
    per_comment = obs.select("*", F.explode(hits).alias("_hit"))
    per_term = per_comment.select("*", F.explode(F.array_distinct(F.col("_hit.terms"))).alias("term"))
    return per_term.select(
        *[F.col(f"`{c}`") for c in obs.columns],
        F.col("_hit.pos").cast("int").alias("comment_pos"),
        F.col("_hit.comment_id").alias("comment_id"),
        "term",
        F.col("_hit.text").alias("flagged_comment"),
    )
