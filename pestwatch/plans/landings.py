"""Jobs about how records landed: completeness, copies, validation and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import validation, watchlists
from pestwatch.operators.versions import LANDING_ORDER, SLOT, distinct_landings, latest_versions
from pestwatch.session import broadcast_if_small, job_dir
from pestwatch.sources.tables import read_table

ROWS_PER_TASK = 100_000


def page_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch request: ids and pages that landed against the announced total."""
    obs = read_table(spark, base, "observations")
    landed = obs.groupBy("request_id").agg(
        F.count_distinct("id").alias("n_landed"), F.count_distinct("page").alias("n_pages")
    )
    req = read_table(spark, base, "fetch_requests")
    n_landed = F.coalesce(F.col("n_landed"), F.lit(0)).cast("long")
    total = F.col("total_results")
    expected = F.when(total == 0, F.lit(0)).otherwise(F.ceil(total / F.col("per_page"))).cast("long")
    status = F.when(n_landed == total, "complete").when(n_landed < total, "short").otherwise("over")
    return req.join(landed, "request_id", "left").select(
        "request_id", "kind", "date_on", "total_results",
        n_landed.alias("n_landed"),
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("long").alias("n_pages"),
        expected.alias("expected_pages"),
        status.alias("status"),
    )


def dedupe_observations(spark: SparkSession, base: str) -> DataFrame:
    """One row per id: watch-list rows (priority 0) win over look-alikes (priority 1), then earliest arrival."""
    obs = read_table(spark, base, "observations")
    ca = broadcast_if_small(watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses")).withColumnRenamed("taxon_id", "_t0"))
    alike = broadcast_if_small(
        watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_LOOKALIKES).withColumnRenamed("taxon_id", "_t1")
    )
    listed = obs.join(ca, F.col("taxon.id") == F.col("_t0"), "left_semi").withColumn("priority", F.lit(0))
    rescued = obs.join(alike, F.col("taxon.id") == F.col("_t1"), "left_semi").withColumn("priority", F.lit(1))
    rows = listed.unionByName(rescued)
    order = F.struct("priority", "fetched_at", "request_id", "page", "position")
    first = rows.groupBy("id").agg(F.min_by(F.struct("priority", "request_id", "page", "position", "quality_grade"), order).alias("v"))
    return first.select("id", "v.priority", "v.request_id", "v.page", "v.position", "v.quality_grade")


def duplicate_landings(spark: SparkSession, base: str) -> DataFrame:
    """Ids that landed more than once, with version counts and whether content changed.

    Rows are folded by version, then by request, then by id, in tasks of about ``ROWS_PER_TASK`` rows however many landed.
    """
    obs = read_table(spark, base, "observations")
    rows = obs.select("id", *SLOT, "quality_grade", C.n_values(F.col("comments")).alias("n_comments"))
    rows = rows.repartition(obs.count() // ROWS_PER_TASK + 1, "id")
    ranges = [f(c).alias(c) for f, names in ((F.min, ("low_grade", "fewest")), (F.max, ("high_grade", "most"))) for c in names]
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_graded")]
    versions = rows.groupBy("id", *SLOT).agg(
        F.count("*").alias("n_rows"), F.count("quality_grade").alias("n_graded"),
        F.min("quality_grade").alias("low_grade"), F.max("quality_grade").alias("high_grade"),
        F.min("n_comments").alias("fewest"), F.max("n_comments").alias("most"),
    )
    requests = versions.groupBy("id", "request_id").agg(F.count("*").alias("n_versions"), *sums, *ranges)
    ids = requests.groupBy("id").agg(F.count("*").alias("n_requests"), F.sum("n_versions").alias("n_versions"), *sums, *ranges)
    regraded = F.col("n_graded").between(1, F.col("n_rows") - 1) | ~F.col("low_grade").eqNullSafe(F.col("high_grade"))
    changed = regraded | (F.col("fewest") != F.col("most"))
    return ids.where("n_rows > 1").select("id", "n_rows", "n_versions", "n_requests", changed.alias("changed"))


def judged_records(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct landed slot with its reject reason (null when valid)."""
    return validation.with_reason(distinct_landings(read_table(spark, base, "observations")))


def validate_records(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Judge every landed record; rejects are also written to a table of their own.

    With ``strict`` the job fails on the first reject instead.
    """
    judged = judged_records(spark, base).select("request_id", "page", "position", "id", "reason", "fetched_at")
    if strict:
        validation.assert_no_rejects(judged)
    rejects_path = f"{job_dir(spark, 'rejects', base=base)}/rejects"
    (
        judged.filter(F.col("reason").isNotNull())
        .withColumn("fetched_day", C.utc_date(F.col("fetched_at")))
        .write.mode("overwrite")
        .partitionBy("fetched_day")
        .parquet(rejects_path)
    )
    return judged.select("request_id", "page", "position", "id", "reason")


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per landing day and reason: rejected rows and distinct ids."""
    judged = judged_records(spark, base).filter(F.col("reason").isNotNull())
    return judged.groupBy(C.utc_date(F.col("fetched_at")).alias("fetched_day"), "reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
    )


def stale_report_days(spark: SparkSession, base: str) -> DataFrame:
    """Posting days with rows that landed after the day's regular fetch (day + 1 day 12 hours)."""
    rows = distinct_landings(read_table(spark, base, "observations")).select("id", "fetched_at", C.posted_day().alias("posted_day"))
    deadline = F.timestamp_micros((F.unix_date("posted_day").cast("long") + 1) * C.MICROS_PER_DAY + 12 * C.MICROS_PER_HOUR)
    late = rows.filter(F.col("posted_day").isNotNull() & (F.col("fetched_at") > deadline))
    return late.groupBy("posted_day").agg(
        F.count(F.lit(1)).alias("n_late_rows"),
        F.count_distinct("id").alias("n_late_ids"),
        F.max("fetched_at").alias("last_fetch"),
    )


def refetch_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Observations whose latest version landed before the newest fetch request for their posting day, to fetch again."""
    requests = read_table(spark, base, "fetch_requests").groupBy(F.col("date_on").alias("posted_day")).agg(F.max("started_at").alias("last_request_at"))
    observations = read_table(spark, base, "observations").select("id", *LANDING_ORDER, "created_at", "created_at_details")
    latest = latest_versions(observations).select("id", "fetched_at", C.posted_day().alias("posted_day"))
    late = latest.join(broadcast_if_small(requests), "posted_day").where(F.col("fetched_at") < F.col("last_request_at"))
    return late.select("posted_day", "id", "fetched_at", "last_request_at")
