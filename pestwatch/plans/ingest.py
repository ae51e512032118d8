"""Loading landed records into the observation table.

The table keeps every valid record by batch and posting day (see
``sources.batches``); the current state is the latest version of each id, taken
on reading. A load that is repeated, or arrives late, changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.functions import columns as C
from pestwatch.operators import validation
from pestwatch.operators.versions import SLOT, latest_versions
from pestwatch.session import job_dir
from pestwatch.sources import batches, pages
from pestwatch.sources.tables import read_table

UPSERT_CUTOFF = "2024-04-01"


def split_valid(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with reason) for ingest: null comment bodies and photo urls are refused."""
    judged = validation.with_reason(landed, check_point=False)
    valid = judged.filter(F.col("reason").isNull()).drop("reason")
    rejects = judged.filter(F.col("reason").isNotNull())
    return valid, rejects


def load_batch(landed: DataFrame, root: str, batch: int) -> None:
    """Add landed records to the table under ``root`` and invalid ones, with their reason, to its rejects."""
    valid, rejects = split_valid(landed)
    batches.write_batch(rejects.dropDuplicates(list(SLOT)), f"{root}/rejects", batch)
    batches.add_observations(valid, f"{root}/records", batch)


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid version of every observation under ``root``."""
    return latest_versions(batches.read_observations(spark, f"{root}/records"))


def ingest_observations(spark: SparkSession, base: str) -> DataFrame:
    """Load all landed records; invalid ones go to a rejects table with their reason.

    Returns one row per id from its latest valid version, with how many
    distinct versions of the id landed (rejected ones included).
    """
    root, landed = job_dir(spark, "ingest", base=base), read_table(spark, base, "observations")
    load_batch(landed, root, 0)
    versions = landed.groupBy("id").agg(F.count_distinct(F.struct(*SLOT)).cast("int").alias("version_count"))
    return current_state(spark, root).join(versions, "id", "left").select(
        "id",
        F.col("taxon.id").alias("taxon_id"),
        C.posted_at().alias("posted_at"),
        "posted_day",
        "quality_grade",
        C.n_values(F.col("photos")).cast("int").alias("n_photos"),
        C.n_values(F.col("comments")).cast("int").alias("n_comments"),
        "version_count",
    )


def upsert_observations(spark: SparkSession, base: str, cutoff=UPSERT_CUTOFF) -> DataFrame:
    """Add the versions landed from ``cutoff`` on to the table of those landed before.

    A version of the later batch stands in for an earlier one if its
    fetched_at is not earlier. ``source`` tells what the later batch did to each id.
    """
    path = f"{job_dir(spark, 'upsert', base=base, cutoff=str(cutoff))}/records"
    landed, added = read_table(spark, base, "observations"), F.col("fetched_at") >= C.utc_instant(cutoff)
    for batch, rows in enumerate((landed.where(~added), landed.where(added))):
        batches.add_observations(rows, path, batch)
    version = F.struct("fetched_at", "batch", "request_id", "page", "position")
    shown = F.struct("fetched_at", "quality_grade", "comments_count", C.n_values(F.col("comments")).cast("int").alias("n_comments"), "batch")
    rows = batches.read_observations(spark, path).groupBy("id").agg(F.max_by(shown, version).alias("now"), F.min("batch").alias("first_batch"))
    source = F.when(F.col("now.batch") == 0, "existing").when(F.col("first_batch") == 0, "updated").otherwise("inserted")
    return rows.select("id", "now.fetched_at", "now.quality_grade", "now.comments_count", "now.n_comments", source.alias("source"))


def ingest_pages(spark: SparkSession, path: str, root: str, strict: bool = False) -> DataFrame:
    """Load landed result pages (JSON lines under ``path``) into the table under ``root`` and return its current state.

    A line that is no complete JSON object goes to the ``broken_pages`` table, an invalid record to ``rejects``, each with
    its reason. The batch is named after ``path``: loading the same pages again replaces them. With ``strict``, the first
    broken line or invalid record raises an error before anything is written.
    """
    whole, broken = pages.split_broken(pages.read_pages(spark, path))
    landed = pages.page_rows(whole)
    if strict:
        if not broken.isEmpty():
            raise ValueError(f"broken page: {broken.first()['line'][:200]}")
        validation.assert_no_rejects(validation.with_reason(landed, check_point=False))
    batch = int.from_bytes(hashlib.sha256(path.encode()).digest()[:7])
    batches.write_batch(broken.distinct(), f"{root}/broken_pages", batch)
    load_batch(landed, root, batch)
    return current_state(spark, root).select(
        "id", "request_id", "fetched_at", C.posted_at().alias("posted_at"), "quality_grade", F.col("taxon.name").alias("scientific_name"),
        F.coalesce(F.transform("comments", lambda c: c["body"]), F.array().cast("array<string>")).alias("comments"),
    )
