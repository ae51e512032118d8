"""Finds passages of benchmark items inside training documents.

Each benchmark item is compared with windows of its own length. Windows that
share a shingle with an item get a 64-bit SimHash; fingerprints meet items of
the same length over a multi-index of bit blocks. With one block more than the
allowed distance, two fingerprints within that distance agree on at least one
block, so none is missed. An exact comparison of the weighted shingles decides.
Everything is built-in expressions, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import SPACE_CLASS, fresh_name, read_table
from pestwatch.session import broadcast_if_small

SHINGLE, PERCENT = 5, 75  # words of a shingle; least similarity of a leak in percent
RADIUS = 22  # bits: windows at the least similarity differ in 11 on average, with a deviation of 3
BROADCAST_ROWS = 2_000_000  # of benchmark shingles, 24 bytes each


def with_shingles(texts: DataFrame, name: str) -> DataFrame:
    """``texts`` with ``text`` replaced by column ``name``: hashes of all runs of SHINGLE words in order.

    Case and punctuation are ignored; a shorter or null text has none. The word
    hashes are a step of their own, or every shingle would cut the text again.
    """
    plain = F.translate(F.lower("text"), ".,;:!?\"'()", "")
    hashed = texts.withColumn("text", F.transform(F.split(F.btrim(plain, F.lit(" \t\n\v\f\r")), f"{SPACE_CLASS}+"), lambda w: F.xxhash64(w)))
    run = F.transform(F.sequence(F.lit(0), F.size("text") - SHINGLE), lambda i: F.xxhash64(*(F.get("text", i + k) for k in range(SHINGLE))))
    return hashed.withColumn(name, F.when(F.size("text") >= SHINGLE, run).otherwise(F.array().cast("array<long>"))).drop("text")


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: each bit is the majority of that bit over the hashes, repeated ones counting again."""
    bit = lambda value, place: F.call_function("shiftright", value, place).bitwiseAND(F.lit(1))
    votes = lambda place: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + 2 * bit(h, place) - 1)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, place: out.bitwiseOR(F.call_function("shiftleft", (votes(place) > 0).cast("long"), place)))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into RADIUS + 1 blocks, as an array of (number, bits) in one long each."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    cut = lambda i, a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) + F.lit(i << 8)
    return F.array(*(cut(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))))


def shared_weight(a: Column, b: Column) -> Column:
    """Size of the intersection of two bags of hashes."""
    times = lambda bag, x: F.size(F.filter(bag, lambda y: y == x))
    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Windows of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns doc_id, text_key (a hash of the text), item_id, start (first word of
    the window, from 0) and similarity (shared over all shingles, repeated ones
    counted) for each window at PERCENT or more; of windows that overlap around
    the same passage all are given. Items of fewer than SHINGLE words are too
    short to tell a leak and are ignored, like null texts; repeated documents
    appear once, and an empty table on either side gives an empty result.
    """
    items = with_shingles(benchmark.select("item_id", "text"), "item").checkpoint()
    items = items.where(F.size("item") > 0).distinct().withColumns({"size": F.size("item"), "item_print": simhash(F.col("item"))}).checkpoint()
    known = broadcast_if_small(items.select("size", F.posexplode_outer("item").alias("at", "shingle")).distinct(), BROADCAST_ROWS)
    cut = with_shingles(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), "all")
    # The outer forms of explode keep the optimizer from testing the arrays first, which would compute them again and again.
    hits = cut.select("doc_id", "text_key", "all", F.posexplode_outer("all").alias("place", "shingle")).join(known, "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.size("all") - F.col("size")))
    windows = hits.select("doc_id", "text_key", "size", start.alias("start"), F.slice("all", start + 1, F.col("size")).alias("window")).distinct()
    # Only windows that share a shingle with an item get this far. Written out, their fingerprints are computed once.
    marked = windows.withColumn("print", simhash(F.col("window"))).checkpoint().withColumn("block", F.explode_outer(blocks(F.col("print"))))
    index = broadcast_if_small(items.withColumn("block", F.explode_outer(blocks(F.col("item_print")))), BROADCAST_ROWS // 20)
    near = marked.join(index, ["size", "block"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    met = near.select("doc_id", "text_key", "item_id", "start", "window", "item").distinct()
    rated = met.withColumn("shared", shared_weight(F.col("window"), F.col("item"))).checkpoint()
    rated = rated.withColumn("whole", F.size("window") + F.size("item") - F.col("shared"))
    return rated.where(100 * F.col("shared") >= PERCENT * F.col("whole")).select("doc_id", "text_key", "item_id", "start", (F.col("shared") / F.col("whole")).alias("similarity"))


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns stay as they are."""
    key = fresh_name(docs.columns, "text_key")
    leaking = find_leaks(docs.select("doc_id", "text"), benchmark).select(F.col("text_key").alias(key)).distinct().checkpoint()
    return docs.withColumn(key, F.xxhash64("text")).join(broadcast_if_small(leaking, BROADCAST_ROWS), key, "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item, with its most similar window."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.start", "best.similarity")
