"""Quality rules with thresholds learned from the corpus instead of fixed cutoffs.

Every text is measured once. The signals of each (language, source) go into
mergeable KLL quantile sketches; a signal's limit is its median plus a multiple
of its upper quartile spread, so each site is judged by its own habits. The
limits are then joined back to filter the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import fresh_name, per_text, read_table, words
from pestwatch.session import broadcast_if_small, ship_package

COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
SPACE, SYMBOLS, CAPITALS = b" \t\n\v\f\r", b"#*$%&|<>", bytes(range(65, 91))

# Signal -> smallest spread assumed for it. A site whose documents are all alike has no spread of its own, and
# without a floor its first document with one symbol would be an outlier.
SIGNALS = {"symbol_share": 0.01, "capital_share": 0.03, "dup_line_share": 0.08, "repeat_share": 0.08}
SPREADS = 5.0
# A (language, source) with fewer documents borrows the limits of its language, and that of the whole corpus.
MIN_GROUP = 50


def repeated_words(tokens: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more in the text, the first occurrence included."""
    n = len(tokens)
    if n < 4:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in tokens), np.int64, n)
    if len(ids) == n:
        return 0
    pairs = codes[:-1] * len(ids) + codes[1:]
    if len(ids) > 1_000_000:  # else the next product could overflow
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(ids) + codes[2:], return_inverse=True, return_counts=True)
    twice = counts[which] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= twice
    return int(covered.sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """The counts named in COUNTS of one UTF-8 text."""
    tokens = words(text)
    inked = text.translate(None, SPACE)
    lines = [x for x in text.split(b"\n") if x.strip(SPACE)]
    return (
        len(tokens),
        len(inked.decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(text) - len(text.translate(None, CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(tokens),
    )


def text_counts(column: Column) -> Column:
    """Struct of the COUNTS of a text column, as longs; a null text counts as empty."""
    count = per_text(lambda texts: dict(zip(COUNTS, zip(*map(count_text, texts), strict=True), strict=True)) if texts else {c: [] for c in COUNTS}, ", ".join(f"{c} long" for c in COUNTS))
    return count(column)


def _signals(counts: Column) -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"), "capital_share": share("n_capitals", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")}


def learn_limits(measured: DataFrame, spreads: float = SPREADS, min_group: int = MIN_GROUP) -> DataFrame:
    """Limits per (lang, source) from quantile sketches of the signal columns of ``measured``.

    Sketches of a source are merged into those of its language and of the
    corpus, which stand in where a source has fewer than ``min_group`` documents.
    """
    sketch = lambda how, column, name: F.expr(f"{how}({column})").alias(name)
    fine = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *(sketch("kll_sketch_agg_double", s, s) for s in SIGNALS))
    fine = fine.checkpoint()  # one row per site: three levels are read from it
    coarse = fine.groupBy("lang").agg(F.sum("n").alias("lang_n"), *(sketch("kll_merge_agg_double", s, f"lang_{s}") for s in SIGNALS))
    whole = fine.agg(*(sketch("kll_merge_agg_double", s, f"all_{s}") for s in SIGNALS))

    def limit(signal: str) -> Column:
        chosen = F.when(F.col("n") >= min_group, F.col(signal)).when(F.col("lang_n") >= min_group, F.col(f"lang_{signal}")).otherwise(F.col(f"all_{signal}"))
        at = lambda rank: F.call_function("kll_sketch_get_quantile_double", chosen, F.lit(rank).cast("double"))
        return (at(0.5) + spreads * F.greatest(at(0.75) - at(0.5), F.lit(SIGNALS[signal]))).alias(f"{signal}_limit")

    joined = fine.alias("f").join(coarse.withColumnRenamed("lang", "of_lang"), F.col("f.lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(whole))  # one row
    return joined.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *map(limit, SIGNALS))


def rate_quality(docs: DataFrame, result: str = "quality", min_words: int = 50, spreads: float = SPREADS, min_group: int = MIN_GROUP) -> DataFrame:
    """``docs`` with a struct column ``result``: the counts of each text, ``base_failed`` and ``kept``.

    ``docs`` needs text, lang and source; other columns pass through, and one
    that already has the name ``result`` is replaced. A document fails the
    base rule with fewer than ``min_words`` words or with more than half of
    them in repeated windows; the others are kept unless a signal exceeds the
    limit of their (lang, source), which may be null like any other value.
    Limits are learned from the documents that pass the base rule. A null or
    empty text has no words and fails; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    own = lambda name: fresh_name(docs.columns, name)
    counts = F.col(own("counts"))
    failed = (counts["n_words"] < min_words) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    measured = docs.withColumn(own("counts"), text_counts(F.col("text")))
    narrow = measured.where(~failed).select("lang", "source", *(c.alias(s) for s, c in _signals(counts).items()))
    limits = learn_limits(narrow, spreads, min_group).checkpoint()
    limits = broadcast_if_small(limits.toDF(*map(own, limits.columns)))
    within = F.lit(True)
    for signal, value in _signals(counts).items():
        within = within & (value <= F.coalesce(F.col(own(f"{signal}_limit")), F.lit(float("inf"))))
    same_site = F.col("lang").eqNullSafe(F.col(own("limit_lang"))) & F.col("source").eqNullSafe(F.col(own("limit_source")))
    verdict = F.struct(*(counts[c].alias(c) for c in COUNTS), failed.alias("base_failed"), (~failed & within).alias("kept"))
    passed = [F.col(f"`{c}`") for c in docs.columns if c.lower() != result.lower()]
    return measured.join(limits, same_site, "left").select(*passed, verdict.alias(result))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``rate_quality`` keeps, with the columns they came with."""
    verdict = fresh_name(docs.columns, "verdict")
    return rate_quality(docs, verdict).where(F.col(verdict)["kept"]).drop(verdict)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document, to see what a filter would drop before it runs."""
    rated = rate_quality(read_table(spark, folder, "documents"))
    return rated.select("doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
