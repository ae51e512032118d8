"""Record validation: a reason per landed row instead of failing the batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestwatch.functions.columns import coordinates, n_values

NULL_COMMENT_BODY = "null_comment_body"
NULL_PHOTO_URL = "null_photo_url"
BAD_POINT = "bad_point"


def reject_reason(check_point: bool = True) -> Column:
    """First reason that applies, or null for a valid record.

    null_comment_body: a comment has a null body; null_photo_url: a photo has
    a null url; bad_point (when checked): a coordinate count other than 0, 2
    or 3, or a latitude ([1]) outside -90..90 or longitude ([0]) outside
    -180..180. A null geojson is valid.
    """
    no_body = F.coalesce(F.exists(F.col("comments"), lambda c: c["body"].isNull()), F.lit(False))
    no_url = F.coalesce(F.exists(F.col("photos"), lambda p: p["url"].isNull()), F.lit(False))
    reason = F.when(no_body, F.lit(NULL_COMMENT_BODY)).when(no_url, F.lit(NULL_PHOTO_URL))
    if check_point:
        coords = coordinates()
        n = n_values(coords)
        x, y = F.get(coords, 0), F.get(coords, 1)
        out_of_range = ~F.coalesce(y.between(-90.0, 90.0) & x.between(-180.0, 180.0), F.lit(True))
        bad = ~n.isin(0, 2, 3) | ((n >= 2) & out_of_range)
        reason = reason.when(bad, F.lit(BAD_POINT))
    return reason


def with_reason(obs: DataFrame, check_point: bool = True) -> DataFrame:
    return obs.withColumn("reason", reject_reason(check_point))


def assert_no_rejects(judged: DataFrame) -> None:
    """Strict mode: fail on the first rejected record."""
    first = judged.filter(F.col("reason").isNotNull()).select("request_id", "page", "position", "id", "reason").limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"rejected record {r['id']} at request {r['request_id']} page {r['page']} position {r['position']}: {r['reason']}")
