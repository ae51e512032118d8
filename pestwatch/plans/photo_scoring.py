"""Jobs over the stored photo files: decoding, model input and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pestwatch.operators import photos
from pestwatch.sources.tables import read_table


def decode_photos(spark: SparkSession, base: str) -> DataFrame:
    return photos.decode_photos(read_table(spark, base, "photo_files"))


def photo_tensors(spark: SparkSession, base: str) -> DataFrame:
    """Shape and per-channel statistics of the normalised 3x224x224 input of every stored photo."""
    return photos.photo_tensor_summaries(read_table(spark, base, "photo_files"))


def score_photos(spark: SparkSession, base: str) -> DataFrame:
    """Logits of every downloadable photo from the default channel-mean model."""
    return photos.score_photos(read_table(spark, base, "photo_files"))
