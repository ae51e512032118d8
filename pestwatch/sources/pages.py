"""Landed result pages of the observation service, as JSON lines.

The lander writes one line per delivered page: the request and page it
answered, the total the service announced, and the results, each annotated
with its position on the page and the time it landed. Reading flattens the
pages into landed observation rows with the schema of ``schemas.OBSERVATION``;
a page without results adds no row. A line that is no complete JSON object is
kept as text, so that it can be rejected instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pestwatch.schemas import OBSERVATION

LANDING_FIELDS = ("request_id", "page", "position", "fetched_at")
# Timestamps in page lines carry microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RESULT = T.StructType(
    [T.StructField("position", T.IntegerType()), T.StructField("fetched_at", T.TimestampType())]
    + [f for f in OBSERVATION.fields if f.name not in LANDING_FIELDS]
)
PAGE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("total_results", T.LongType()),
        T.StructField("results", T.ArrayType(RESULT)),
    ]
)
BROKEN = "broken_line"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The page lines themselves, with the declared page schema; a line that can't be read is in ``broken_line``."""
    schema = T.StructType([*PAGE.fields, T.StructField(BROKEN, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN, "timestampFormat": TIMESTAMP_FORMAT}
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.from_json("value", schema, options).alias("page")).select("page.*")


def split_broken(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(whole pages, broken lines with their reason)."""
    broken = pages.where(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("line"), F.lit("no_complete_json").alias("reason"))
    return pages.where(F.col(BROKEN).isNull()).drop(BROKEN), broken


def page_rows(pages: DataFrame) -> DataFrame:
    """Flatten pages into landed observation rows, in the observation table's column order."""
    rows = pages.select("request_id", "page", F.inline("results"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in OBSERVATION.fields])


def read_result_pages(spark: SparkSession, path: str) -> DataFrame:
    """The landed rows of all whole pages."""
    return page_rows(split_broken(read_pages(spark, path))[0])


def page_sizes(pages: DataFrame) -> DataFrame:
    """(request_id, page, total_results, n_results) of every landed page."""
    return pages.select("request_id", "page", "total_results", F.coalesce(F.size("results"), F.lit(0)).alias("n_results"))
