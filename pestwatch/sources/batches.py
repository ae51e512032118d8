"""Tables that grow by batches: each batch is a folder of its own, and readers take the latest version of every record.

A batch is written whole and never changes another one. After a stop, the same
batch is written again and replaces what it left; its input is still there, so
nothing is lost, and nothing counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pestwatch.functions import columns as C
from pestwatch.schemas import OBSERVATION


def write_batch(rows: DataFrame, path: str, batch: int, *partition_by: str) -> None:
    """Write a batch of the table at ``path``, in place of an earlier try."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All batches of a table, with the number of each in ``batch``; no rows before the first."""
    declared = spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("long")).schema
    try:
        return spark.read.schema(declared).option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)


def add_observations(rows: DataFrame, path: str, batch: int) -> None:
    """Add landed records to an observation table, by posting day."""
    write_batch(rows.withColumn("posted_day", C.posted_day()), path, batch, "posted_day")


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Every record added to an observation table, with posted_day and batch."""
    return read_batches(spark, path, StructType([*OBSERVATION.fields, StructField("posted_day", DateType())]))
