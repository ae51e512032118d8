"""Document lengths from flat token files: bare token ids, documents parted only by a separator id, no index.

Files are read in blocks, in parallel; each block finds its separators with one
vectorised search. A document may span many blocks, so a prefix scan over the
blocks tells each one where the last document before it ended.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestwatch.session import ship_package

BLOCK_TOKENS = 1 << 21
RUN = 1000  # blocks that one window task scans; the scan then continues over the runs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it (local ones have a single slash)."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def _find_separators(separator: int, dtype: str, block_tokens: int):
    """For blocks (path, length, block): the positions of separators in the file; an unfinished last document ends with it."""
    width = np.dtype(dtype).itemsize

    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                start, total = row["block"] * block_tokens, row["length"] // width
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(width * min(block_tokens, total - start), width * start), dtype)
                ends = start + np.flatnonzero(tokens == separator)
                if start + len(tokens) == total and tokens[-1] != separator:
                    ends = np.append(ends, total)
                yield pa.RecordBatch.from_pydict({"path": [row["path"]], "block": [row["block"]], "ends": pa.array([ends], pa.list_(pa.int64()))})

    return scan


def token_counts(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document in the token files under ``path``: path, document (from 0), start (its first token) and n_tokens.

    Separators belong to no document; two in a row enclose an empty one. Tokens
    after the last separator are a document too. An empty file has none, and
    bytes beyond the last whole token are ignored.
    """
    ship_package(spark)
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).select("path", "length").where(F.col("length") >= width)
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.floor(F.col("length") / width) - 1) / block_tokens))))
    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "path", "block")
    found = spread.mapInArrow(_find_separators(separator, dtype, block_tokens), "path string, block long, ends array<long>").checkpoint()

    last, size = F.array_max("ends"), F.size("ends").cast("long")
    summary = found.select("path", "block", F.floor(F.col("block") / RUN).alias("run"), last.alias("last"), size.alias("n"))
    runs = summary.groupBy("path", "run").agg(F.max("last").alias("run_last"), F.sum("n").alias("run_n"))
    so_far = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("path", "run", F.max("run_last").over(so_far("path", by="run")).alias("run_last"), F.sum("run_n").over(so_far("path", by="run")).alias("run_n"))
    inner = summary.select("path", "run", "block", F.max("last").over(so_far("path", "run", by="block")).alias("last"), F.sum("n").over(so_far("path", "run", by="block")).alias("n"))
    zero = lambda c, default: F.coalesce(F.col(c), F.lit(default))
    carried = inner.join(runs, ["path", "run"]).select("path", "block", F.greatest(zero("last", -1), zero("run_last", -1)).alias("carry"), (zero("n", 0) + zero("run_n", 0)).alias("before"))
    ended = found.join(carried, ["path", "block"]).select("path", "carry", "before", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("carry")).otherwise(F.element_at("ends", F.greatest(F.col("i"), F.lit(1)))) + 1
    return ended.select("path", (F.col("before") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
