"""Removal of lines that a site repeats on many of its pages: menus, notices, licence lines.

A line is judged by its frequency relative to the site: the pages of a host
that contain it, divided by all pages of the host. All of it is built-in
expressions on line hashes; texts are never shuffled unless the lists of
repeated lines outgrow a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import SPACE_CLASS, fresh_name, read_table

MAX_SHARE = 0.08  # of a host's pages; a line on more of them is boilerplate
MIN_PAGES = 5  # pages that must hold a line, so that small hosts keep theirs
COPIED = 6  # repeated lines for each other line that make a copied page: two such pages share three quarters of their lines
BROADCAST_LINES = 1_000_000  # line hashes of 8 bytes


def repeated_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host of ``pages`` (host, text), the hashes of its boilerplate lines as an array ``lines``.

    Copies of a page count once, so a page that was crawled often does not turn
    its own lines into boilerplate. Exact copies have equal texts. Near copies
    consist almost wholly of lines over the share, and those of one page have
    the rarest of these lines in common; they are put together and all lines
    counted again, until no copies are left. A host's array is bounded: with L
    lines on an average page, at most L / max_share lines can exceed the share.
    """
    inked = F.filter(F.split("text", "\n"), lambda line: F.regexp_replace(line, SPACE_CLASS, "") != "")
    distinct = pages.where(F.col("text").isNotNull()).groupBy("host", F.xxhash64("text").alias("page")).agg(F.first(F.array_distinct(F.transform(inked, lambda line: F.xxhash64(line)))).alias("lines"))
    distinct = distinct.checkpoint()  # hashes only; read for the totals, for the lines and for near copies
    while True:
        totals = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
        counts = distinct.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
        hot = counts.alias("c").join(totals.alias("t"), F.col("c.host").eqNullSafe(F.col("t.host"))).where(F.col("n") > max_share * F.col("pages"))
        lists = hot.groupBy("c.host").agg(F.transform(F.sort_array(F.collect_list(F.struct("n", "line"))), lambda x: x["line"]).alias("lines")).checkpoint()  # rarest first
        found = distinct.alias("d").join(sendable(lists, "lines").alias("l"), F.col("d.host").eqNullSafe(F.col("l.host"))).select("d.host", "page", F.size("d.lines").alias("size"), F.array_intersect("l.lines", "d.lines").alias("repeated"))
        other = F.col("size") - F.size("repeated")
        near = found.where((F.size("repeated") > 0) & (F.size("repeated") >= COPIED * other)).select("host", "page", F.get("repeated", F.lit(0)).alias("rarest")).checkpoint()
        firsts = near.groupBy("host", "rarest").agg(F.min("page").alias("page"))
        copies = without(near, firsts).checkpoint()
        if copies.isEmpty():
            return lists
        distinct = without(distinct, copies).checkpoint()


def without(pages: DataFrame, others: DataFrame) -> DataFrame:
    """``pages`` (host, page) that are not among ``others``."""
    return pages.alias("a").join(others.alias("b"), F.col("a.host").eqNullSafe(F.col("b.host")) & (F.col("a.page") == F.col("b.page")), "left_anti")


def sendable(lists: DataFrame, column: str) -> DataFrame:
    """``lists``, marked for a broadcast if its arrays in ``column`` are few enough in all."""
    listed = lists.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(lists) if listed <= BROADCAST_LINES else lists


def drop_boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, plus ``n_lines`` and ``n_dropped_lines``.

    ``docs`` needs text and the column named by ``host`` (null is a host like
    any other); further columns pass through, and ones already named n_lines
    or n_dropped_lines are replaced. Copied pages count as one and so keep their
    lines, for near-duplicate removal to judge. Blank lines are never dropped.
    A null text stays null with no lines; an empty table gives an empty result.
    """
    own = lambda name: fresh_name(docs.columns, name)
    lists = repeated_lines(docs.select(F.col(f"`{host}`").alias("host"), "text"), max_share, min_pages).toDF(own("host"), own("repeated"))
    lists = sendable(lists, own("repeated"))
    lines, repeated = F.split("text", "\n"), F.coalesce(F.col(own("repeated")), F.array().cast("array<long>"))
    left = F.when(F.size(repeated) == 0, lines).otherwise(F.filter(lines, lambda line: ~F.array_contains(repeated, F.xxhash64(line))))
    marked = docs.join(lists, F.col(f"`{host}`").eqNullSafe(F.col(own("host"))), "left").withColumns({own("all_lines"): lines, own("left"): left})
    total, kept = F.coalesce(F.size(own("all_lines")), F.lit(0)), F.size(own("left"))
    whole = kept == total
    text = F.when(F.col("text").isNull() | whole, F.col("text")).otherwise(F.array_join(own("left"), "\n"))
    counts = {"n_lines": F.greatest(total, F.lit(0)), "n_dropped_lines": F.when(F.col("text").isNull() | whole, 0).otherwise(total - kept)}
    passed = [text.alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() not in counts]
    return marked.select(*passed, *(value.alias(name) for name, value in counts.items()))


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines, with the columns they came with; ``n_chars`` follows the new text."""
    held = {c: fresh_name(docs.columns, f"held_{c}") for c in docs.columns if c.lower() in ("n_lines", "n_dropped_lines")}
    cleaned = drop_boilerplate(docs.withColumnsRenamed(held)).withColumnsRenamed({"n_lines": "new_n_lines", "n_dropped_lines": "new_n_dropped"} if held else {}).withColumnsRenamed({v: k for k, v in held.items()})
    return cleaned.select(*(F.length("text").cast(kind).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c, kind in docs.dtypes))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines its source repeats, and how many lines that removed."""
    cleaned = drop_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")
