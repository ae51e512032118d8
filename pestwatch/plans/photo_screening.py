"""Photo jobs over stored files and stored model outputs: URLs, downloads and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.operators import verdicts, watchlists
from pestwatch.operators.versions import latest_versions, latest_where
from pestwatch.session import broadcast_if_small
from pestwatch.sources.tables import read_table


def photo_rows(obs: DataFrame) -> DataFrame:
    """(id, pos, photo_id, url): one row per photo element, URL in its large form."""
    exploded = obs.select("id", F.posexplode("photos").alias("pos", "p"))
    return exploded.select("id", F.col("pos").cast("int").alias("pos"), F.col("p.id").alias("photo_id"), C.large_url(F.col("p.url")).alias("url"))


def photo_urls(spark: SparkSession, base: str) -> DataFrame:
    return photo_rows(latest_versions(read_table(spark, base, "observations")))


def scan_photos(spark: SparkSession, base: str) -> DataFrame:
    """Download status of every photo: ok, failed or missing, with the size of good files."""
    photos = photo_rows(latest_versions(read_table(spark, base, "observations"))).filter(F.col("url").isNotNull())
    files = read_table(spark, base, "photo_files").select(
        "url",
        ((F.col("http_status") == 200) & F.col("content").isNotNull()).alias("_ok"),
        F.length("content").cast("int").alias("_n"),
    )
    joined = photos.join(files, "url", "left")
    status = F.when(F.col("_ok").isNull(), "missing").when(F.col("_ok"), "ok").otherwise("failed")
    return joined.select("id", "pos", "url", status.alias("status"), F.when(F.col("_ok"), F.col("_n")).alias("n_bytes"))


def photo_labels(spark: SparkSession, base: str) -> DataFrame:
    return verdicts.photo_labels(read_table(spark, base, "photo_scores"))


MATCH_ON = ("scientific", "either")


def with_listed_name(rows: DataFrame, names: DataFrame, match_on: str = "scientific") -> DataFrame:
    """Rows whose taxon is a ``name`` of ``names``: exactly by its scientific name, or by either name.

    Staff lists often give common names; ``match_on="either"`` also accepts the preferred common name. A row comes
    twice where both of its names are listed.
    """
    if match_on not in MATCH_ON:
        raise ValueError(f"match_on is one of {MATCH_ON}")
    own = [F.col("taxon.name"), F.col("taxon.preferred_common_name")][: 1 + (match_on == "either")]
    named = rows.select("*", F.explode(F.array_distinct(F.array(*own))).alias("_name"))
    return named.join(broadcast_if_small(names), F.col("_name") == names["name"], "left_semi").drop("_name")


def photo_verdicts(spark: SparkSession, base: str, default: str = config.INVASIVE, match_on: str = "scientific") -> DataFrame:
    """Verdicts of observations of the target and look-alike species (by exact name, see ``with_listed_name``)."""
    names = watchlists.listed_names(read_table(spark, base, "species_roles"), [config.LIST_TARGETS, config.LIST_LOOKALIKES])
    rows = latest_where(read_table(spark, base, "observations"), lambda df: with_listed_name(df, names, match_on))
    judged = verdicts.photo_verdicts(rows.select("id", "photos"), read_table(spark, base, "photo_scores"), default)
    return judged.select("id", "verdict", "n_scored")


def copyright_photo_sets(spark: SparkSession, base: str) -> DataFrame:
    def n_flagged():
        return F.size(F.filter(F.coalesce(F.col("photos"), F.array()), lambda p: C.is_copyright(p["url"])))

    rows = latest_where(read_table(spark, base, "observations"), lambda df: df.filter(n_flagged() > 0))
    return rows.select("id", C.n_values(F.col("photos")).cast("int").alias("n_photos"), n_flagged().cast("int").alias("n_flagged"))


def ca_day_rows(spark: SparkSession, base: str, day) -> DataFrame:
    """Latest versions posted on ``day`` in the CA box whose taxon is on the CA watch list."""
    listed = broadcast_if_small(watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses")).withColumnRenamed("taxon_id", "_t"))

    def keep(df: DataFrame) -> DataFrame:
        return df.filter(C.posted_on(day) & C.in_box(config.CA_BOX)).join(listed, F.col("taxon.id") == F.col("_t"), "left_semi")

    return latest_where(read_table(spark, base, "observations"), keep)


def verify_target_rows(rows: DataFrame, targets: DataFrame, scores: DataFrame, match_on: str = "scientific") -> DataFrame:
    """Set the verdict of target rows (exact name, see ``with_listed_name``) from their photos, default invasive.

    Other rows keep their verdict ('' when they had none); no row is dropped.
    """
    if "verdict" not in rows.columns:
        rows = rows.withColumn("verdict", F.lit(""))
    scored = verdicts.photo_verdicts(with_listed_name(rows, targets, match_on).select("id", "photos"), scores, config.INVASIVE)
    scored = scored.select("id", F.col("verdict").alias("_new"))
    return rows.join(scored, "id", "left").withColumn("verdict", F.coalesce("_new", "verdict")).drop("_new")


def verify_targets(spark: SparkSession, base: str, day=config.DEFAULT_DAY, match_on: str = "scientific") -> DataFrame:
    rows = ca_day_rows(spark, base, day).select("id", "taxon", "photos")
    targets = watchlists.listed_names(read_table(spark, base, "species_roles"), [config.LIST_TARGETS])
    return verify_target_rows(rows, targets, read_table(spark, base, "photo_scores"), match_on).select("id", "verdict")


def lookalike_rows(spark: SparkSession, base: str, day=None) -> DataFrame:
    """Latest versions of look-alike taxa (listed by id) in the CA box, optionally on one day."""
    ids = broadcast_if_small(
        watchlists.listed_ids(read_table(spark, base, "species_roles"), config.LIST_LOOKALIKES).withColumnRenamed("taxon_id", "_t")
    )

    def keep(df: DataFrame) -> DataFrame:
        cond = C.in_box(config.CA_BOX)
        if day is not None:
            cond = cond & C.posted_on(day)
        return df.filter(cond).join(ids, F.col("taxon.id") == F.col("_t"), "left_semi")

    return latest_where(read_table(spark, base, "observations"), keep)


def rescue_rows(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Look-alike rows that photo scoring judges invasive (default non_invasive)."""
    judged = verdicts.photo_verdicts(rows, scores, config.NON_INVASIVE)
    return judged.filter(F.col("verdict") == config.INVASIVE)


def rescue_lookalikes(spark: SparkSession, base: str, day=config.DEFAULT_DAY) -> DataFrame:
    rows = lookalike_rows(spark, base, day).select("id", "taxon", "photos")
    rescued = rescue_rows(rows, read_table(spark, base, "photo_scores"))
    return rescued.select("id", F.col("taxon.id").alias("taxon_id"), "verdict")


def lookalike_rescue_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per posting day and verdict, how many look-alike sightings in the CA box were screened."""
    rows = lookalike_rows(spark, base).select("id", "photos", C.posted_day().alias("posted_day"))
    judged = verdicts.photo_verdicts(rows, read_table(spark, base, "photo_scores"), "unscored")
    return judged.groupBy("posted_day", "verdict").agg(F.count_distinct("id").alias("n_obs"))
