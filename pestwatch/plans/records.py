"""Record-level jobs over the current state of observations.

Each job takes a session and the folder of landed tables and returns a lazy
DataFrame. The current state is the latest landed version of each id
(see ``operators.versions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.config import Box
from pestwatch.functions import columns as C
from pestwatch.operators import comments as CM
from pestwatch.operators import filters, geocode, watchlists
from pestwatch.operators.ordering import row_numbers
from pestwatch.operators.versions import latest_versions, latest_where
from pestwatch.session import broadcast_if_small
from pestwatch.sources.tables import read_table


def current(spark: SparkSession, base: str) -> DataFrame:
    """Latest landed version of every observation."""
    return latest_versions(read_table(spark, base, "observations"))


def ca_watchlist_ids_frame(spark: SparkSession, base: str) -> DataFrame:
    return watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses"))


def observations_of_taxa(spark: SparkSession, base: str, taxon_ids: Sequence[int] | None = None) -> DataFrame:
    """Observations of the listed taxa or their descendants (by the record's ancestry)."""
    if taxon_ids is None:
        listed = ca_watchlist_ids_frame(spark, base)
    else:
        listed = spark.createDataFrame([(int(t),) for t in taxon_ids], "taxon_id bigint")
    obs = read_table(spark, base, "observations")
    rows = latest_where(obs, lambda df: filters.of_taxa(df, listed))
    return rows.select("id", F.col("taxon.id").alias("taxon_id"), "matched_by")


def observations_by_taxon_name(spark: SparkSession, base: str, names: Sequence[str] | None = None) -> DataFrame:
    """Observations whose scientific or common name equals a listed name, ignoring case and outer blanks."""
    if names is None:
        listed = watchlists.listed_names(read_table(spark, base, "species_roles"))
    else:
        listed = spark.createDataFrame([(n,) for n in names], "name string")
    norm = listed.select(F.lower(F.trim(F.col("name"))).alias("_n")).filter(F.col("_n").isNotNull()).distinct()
    sci_names = broadcast_if_small(norm.withColumnRenamed("_n", "_sci"))
    common_names = broadcast_if_small(norm.withColumnRenamed("_n", "_common"))

    def keep(df: DataFrame) -> DataFrame:
        # Left joins on a distinct key never multiply rows, so this stays a row filter.
        return (
            df.join(sci_names, F.lower(F.trim(F.col("taxon.name"))) == F.col("_sci"), "left")
            .join(common_names, F.lower(F.trim(F.col("taxon.preferred_common_name"))) == F.col("_common"), "left")
            .filter(F.col("_sci").isNotNull() | F.col("_common").isNotNull())
        )

    rows = latest_where(read_table(spark, base, "observations"), keep)
    return rows.select("id", F.col("taxon.id").alias("taxon_id"), F.least("_sci", "_common").alias("matched_name"))


def observations_by_group(spark: SparkSession, base: str, groups: Sequence[str] = (config.COMMENT_GROUP,)) -> DataFrame:
    rows = latest_where(read_table(spark, base, "observations"), lambda df: filters.of_groups(df, groups))
    return rows.select("id", F.col("taxon.iconic_taxon_name").alias("iconic_taxon_name"))


def observations_posted_on(spark: SparkSession, base: str, day=config.DEFAULT_DAY) -> DataFrame:
    rows = latest_where(read_table(spark, base, "observations"), lambda df: df.filter(C.posted_on(day)))
    return rows.select("id", C.posted_at().alias("posted_at"))


def observations_posted_between(
    spark: SparkSession, base: str, date_from="2024-04-01T00:00:00Z", date_to="2024-04-07T23:59:59.999999Z"
) -> DataFrame:
    obs = read_table(spark, base, "observations")
    if date_from is None and date_to is None:
        rows = latest_versions(obs)
    else:
        rows = latest_where(obs, lambda df: filters.posted_between(df, date_from, date_to))
    return rows.select("id", C.posted_at().alias("posted_at"))


def observations_in_area(spark: SparkSession, base: str, box: Box | None = config.CA_BOX) -> DataFrame:
    obs = read_table(spark, base, "observations")
    rows = latest_versions(obs) if box is None else latest_where(obs, lambda df: filters.in_area(df, box))
    return rows.select("id", C.lon().alias("lon"), C.lat().alias("lat"))


def commented_observations(spark: SparkSession, base: str) -> DataFrame:
    rows = latest_where(read_table(spark, base, "observations"), filters.commented)
    return rows.select("id", "comments_count", C.n_values(F.col("comments")).cast("int").alias("n_comments"))


def exclude_lookalikes_rows(rows: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Drop rows whose scientific name contains a ``name`` of ``lookalikes`` (in the same letter case).

    Rows without a name stay, and an empty name list drops nothing.
    """
    hits = watchlists.names_with_part(rows.select(F.col("taxon.name").alias("name")), lookalikes)
    return rows.join(broadcast_if_small(hits), F.col("taxon.name") == hits["name"], "left_anti")


def exclude_lookalikes(spark: SparkSession, base: str) -> DataFrame:
    listed = ca_watchlist_ids_frame(spark, base)
    rows = latest_where(
        read_table(spark, base, "observations"),
        lambda df: df.join(broadcast_if_small(listed), F.col("taxon.id") == listed["taxon_id"], "left_semi"),
    )
    names = watchlists.listed_names(read_table(spark, base, "species_roles"), [config.LIST_LOOKALIKES])
    return exclude_lookalikes_rows(rows, names).select("id", F.col("taxon.name").alias("name"))


def watchlist_observations(spark: SparkSession, base: str) -> DataFrame:
    """One row per observation and leg whose taxon is on that leg's list."""
    legs = watchlists.leg_watchlists(read_table(spark, base, "project_responses"), read_table(spark, base, "species_roles"))
    legs = broadcast_if_small(legs.withColumnRenamed("taxon_id", "_tid"))
    obs = read_table(spark, base, "observations")
    rows = latest_where(obs, lambda df: df.join(legs, F.col("taxon.id") == F.col("_tid"), "left_semi"))
    return rows.join(legs, F.col("taxon.id") == F.col("_tid")).select("leg", "id", F.col("taxon.id").alias("taxon_id"))


def flatten_rows(obs: DataFrame) -> DataFrame:
    """Nested records to the flat summary record.

    A null taxon gives '' for its three strings and a null id; a null field
    inside a present taxon stays null. Photos give large URLs ([] without
    photos), a null geojson gives [] coordinates, and comments give bodies
    (null without comments).
    """
    taxon = F.col("taxon")

    def taxon_text(field: str):
        return F.when(taxon.isNull(), F.lit("")).otherwise(taxon[field])

    return obs.select(
        "id",
        "quality_grade",
        taxon_text("preferred_common_name").alias("name"),
        taxon_text("name").alias("name_alt"),
        "uri",
        C.photo_urls().alias("image_urls"),
        F.when(F.col("geojson").isNull(), F.array().cast("array<double>"))
        .otherwise(F.col("geojson.coordinates"))
        .alias("coordinates"),
        C.posted_at().alias("created_at"),
        F.col("observed_on").alias("observed_at"),
        F.col("user.login").alias("username"),
        taxon_text("iconic_taxon_name").alias("taxon_name"),
        taxon["id"].alias("taxon_id"),
        F.transform(F.col("comments"), lambda c: c["body"]).alias("comments"),
    )


def flatten_summary(spark: SparkSession, base: str) -> DataFrame:
    return flatten_rows(current(spark, base))


def point_shape() -> F.Column:
    n = C.n_values(C.coordinates())
    return (
        F.when(n == 0, F.lit("none"))
        .when(n == 1, F.lit("short"))
        .when(n == 2, F.lit("point"))
        .otherwise(F.lit("point_alt"))
    )


def observation_points(spark: SparkSession, base: str) -> DataFrame:
    x, y = C.lon(), C.lat()
    in_range = F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(y.between(-90.0, 90.0) & x.between(-180.0, 180.0), F.lit(False))
    )
    return current(spark, base).select(
        "id", x.alias("lon"), y.alias("lat"), point_shape().alias("shape"), in_range.alias("in_range")
    )


def located(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows with lon, lat and their geocoded place."""
    pts = rows.withColumn("lon", C.lon()).withColumn("lat", C.lat())
    return geocode.geocode_within(pts, places)


def geocode_observations(spark: SparkSession, base: str) -> DataFrame:
    rows = located(current(spark, base).select("id", "geojson"), read_table(spark, base, "places"))
    return rows.select("id", "place_id", "city", "province", "country")


def keep_countries(rows: DataFrame, countries: Sequence[str] = ("ca", "us")) -> DataFrame:
    """Keep Canada and the US, then drop coordinates and country."""
    return rows.filter(F.col("country").isin(list(countries))).drop("country", "lon", "lat", "geojson")


def ca_us_located(spark: SparkSession, base: str) -> DataFrame:
    rows = located(current(spark, base).select("id", "geojson"), read_table(spark, base, "places"))
    return keep_countries(rows).select("id", "city", "province")


def unplaced_observations(spark: SparkSession, base: str) -> DataFrame:
    rows = located(current(spark, base).select("id", "geojson"), read_table(spark, base, "places"))
    reason = (
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("no_point"))
        .when(~(F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)), F.lit("out_of_range"))
        .when(F.col("place_id").isNull(), F.lit("no_place"))
    )
    return rows.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def nearest_place(spark: SparkSession, base: str, radius_km: float = 50.0) -> DataFrame:
    rows = current(spark, base).select("id", C.lon().alias("lon"), C.lat().alias("lat"))
    rows = rows.filter(F.col("lat").between(-90.0, 90.0) & F.col("lon").isNotNull())
    out = geocode.nearest_place(rows, read_table(spark, base, "places"), radius_km)
    return out.select("id", "place_id", "distance_km")


def place_addresses(spark: SparkSession, base: str) -> DataFrame:
    return geocode.place_addresses(read_table(spark, base, "places"))


def observation_comments(spark: SparkSession, base: str) -> DataFrame:
    return CM.comments_with_lag(current(spark, base))


def clean_comment_text(spark: SparkSession, base: str) -> DataFrame:
    return CM.cleaned_comments(current(spark, base))


def comment_term_matches(spark: SparkSession, base: str, terms: Sequence[str] = config.ALERT_TERMS) -> DataFrame:
    """Every lexicon match of every cleaned comment, in order."""
    hits = CM.latest_term_hits(read_table(spark, base, "observations"), terms)
    return hits.select("id", "pos", F.posexplode("terms").alias("match_no", "term"))


def flag_comments(spark: SparkSession, base: str, terms: Sequence[str] = config.ALERT_TERMS) -> DataFrame:
    return CM.with_flags(current(spark, base).select("id", "comments"), terms).select(
        "id", "flagged_comments", "flagged_terms"
    )


# Deepest page end served by a top-k; deeper pages number the whole day with a distributed sort instead.
TOP_K_ROWS = 100_000


def observation_page(
    spark: SparkSession, base: str, day=config.DEFAULT_DAY, page: int = 2, per_page: int = 200, top_k_rows: int = TOP_K_ROWS
) -> DataFrame:
    """Page ``page`` (from 1) of ``per_page`` rows of the day, newest posting first.

    A shallow page is a top-k: only the first page * per_page rows are ever
    sorted together. A top-k gathers its k rows in one task, so a page that
    ends beyond ``top_k_rows`` numbers the day's rows with a range-partitioned
    sort instead, and keeps the page's ranks.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    rows = latest_where(read_table(spark, base, "observations"), lambda df: df.filter(C.posted_on(day)))
    rows = rows.select("id", C.posted_at().alias("posted_at"))
    order = [F.col("posted_at").desc(), F.col("id").desc()]
    end = page * per_page
    if end <= top_k_rows:
        rows = rows.orderBy(*order).limit(end)
    ranked = row_numbers(rows, [], order, "rank").withColumn("rank", F.col("rank") + 1)
    return ranked.filter(F.col("rank").between((page - 1) * per_page + 1, end)).select("rank", "id", "posted_at")


def recent_observations_ordered(spark: SparkSession, base: str, as_of=config.DEFAULT_AS_OF, n: int = config.COMMENT_DAYS) -> DataFrame:
    import datetime as dt

    if n < 1:
        raise ValueError("the look-back needs at least one day")
    end = C.as_date(as_of) - dt.timedelta(days=1)
    start = C.as_date(as_of) - dt.timedelta(days=n)

    def keep(df: DataFrame) -> DataFrame:
        return filters.of_groups(df, [config.COMMENT_GROUP]).filter(C.posted_between_days(start, end))

    rows = latest_where(read_table(spark, base, "observations"), keep)
    rows = rows.select("id", C.posted_day().alias("posted_day"), C.posted_at().alias("posted_at"))
    order = [F.col("posted_day").asc(), F.col("posted_at").desc(), F.col("id").asc()]
    return row_numbers(rows, [], order).select("row_no", "id", "posted_day", "posted_at")
