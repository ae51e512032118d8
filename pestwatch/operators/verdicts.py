"""Photo verdicts from stored model outputs.

A photo says 'invasive' when class 0 wins (a tie included) and
'non_invasive' when class 1 wins; an empty output means the photo was not
scored. A set with a copyright-marked URL may not be scored at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions.columns import is_copyright, photo_urls


def label(logits: Column) -> Column:
    """'invasive' when logits[0] >= logits[1], 'non_invasive' when logits[1] wins, null when empty."""
    a, b = F.get(logits, 0), F.get(logits, 1)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(b.isNull() | (a >= b), F.lit(config.INVASIVE))
        .otherwise(F.lit(config.NON_INVASIVE))
    )


def margin(logits: Column) -> Column:
    return F.get(logits, 0).cast("double") - F.get(logits, 1).cast("double")


def photo_labels(scores: DataFrame) -> DataFrame:
    return scores.select("url", label(F.col("logits")).alias("label"), margin(F.col("logits")).alias("margin"))


def copyright_blocked() -> Column:
    """The row's photo set holds a URL marked as copyrighted (any letter case)."""
    return F.exists(photo_urls(), is_copyright)


def photo_verdicts(rows: DataFrame, scores: DataFrame, default: str | None) -> DataFrame:
    """Add ``verdict`` and ``n_scored`` to rows of distinct ids.

    verdict: REMOVED-COPYRIGHT for a copyright-marked set; else 'invasive'
    if any scored photo says so; else 'non_invasive' if any photo was scored;
    else ``default``. Photo order and repeated URLs do not matter.

    Each row is exploded to its distinct photo URLs (an empty set keeps one
    row), looked up in the scores, and folded back by id in one aggregation,
    so the input is read once.
    """
    cols = rows.columns
    exploded = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_row"),
        F.explode_outer(F.array_distinct(photo_urls())).alias("url"),
    )
    scored = scores.filter(F.size("logits") > 0).select(
        "url", (label(F.col("logits")) == F.lit(config.INVASIVE)).alias("_says_invasive")
    )
    per_id = exploded.join(scored, "url", "left").groupBy(F.col("_row.id").alias("_id")).agg(
        F.any_value("_row").alias("_row"),
        F.bool_or("_says_invasive").alias("_any_invasive"),
        F.count("_says_invasive").cast("int").alias("n_scored"),
    )
    verdict = (
        F.when(F.exists(F.coalesce(F.col("_row.photos"), F.array()), lambda p: is_copyright(p["url"])), F.lit(config.COPYRIGHT_BLOCKED))
        .when(F.coalesce(F.col("_any_invasive"), F.lit(False)), F.lit(config.INVASIVE))
        .when(F.col("n_scored") > 0, F.lit(config.NON_INVASIVE))
        .otherwise(F.lit(default).cast("string"))
    )
    return per_id.select(*[F.col("_row")[c].alias(c) for c in cols], verdict.alias("verdict"), "n_scored")
