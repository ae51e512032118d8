"""Readers of the landed tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestwatch.schemas import TABLES


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table under ``base`` (a folder of ``<name>.parquet``)."""
    return spark.read.schema(TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "observations")


def places(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "places")
