"""Preparation of a training corpus: a chain of stages over the documents table.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last returns their token ids. ``run`` writes the result of
every stage and hands the written table to the next, so that a lost executor or
a restart never repeats more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.boilerplate import clean_lines
from pestwatch.llm.bpe import encode_documents, tokenizer_config
from pestwatch.llm.decontaminate import drop_leaking
from pestwatch.llm.jaccard import near_duplicates
from pestwatch.llm.quality import keep_good
from pestwatch.llm.text import fresh_name, read_table
from pestwatch.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return clean_lines(docs)


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest doc_id, and one without doc_id only if none has one.

    A row is known by its doc_id and text together, so different texts with the same doc_id are judged apart.
    """
    own = [fresh_name(docs.columns, f"row_{part}") for part in ("unnamed", "id", "text")]
    named = F.coalesce(F.col("doc_id"), F.lit(0).cast(docs.schema["doc_id"].dataType))
    keyed = docs.withColumns(dict(zip(own, (F.col("doc_id").isNull(), named, F.xxhash64("text")), strict=True)))
    classes = near_duplicates(keyed.select(F.struct(*own).alias("doc_id"), "text"))
    firsts = classes.where("doc_id = component_id").select(*(F.col("doc_id")[part].alias(part) for part in own)).distinct()
    # Both steps go by the same plain columns, so that the texts are shuffled once for the two.
    return keyed.join(firsts, own, "left_semi").dropDuplicates(own).select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaking(docs, read_table(spark, folder, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number."""
    return encode_documents(docs, tokenizer_config())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", ngram_jaccard_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("BPE encoding", bpe_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; results lie in a new folder under the work folder."""
    docs, out = read_table(spark, folder, "documents"), f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
