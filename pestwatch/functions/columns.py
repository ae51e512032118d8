"""Column expressions over landed observation records.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates are taken in UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pestwatch.config import Box

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def posted_at() -> Column:
    """Posting time: ``created_at``, else ``created_at_details.date``."""
    return F.coalesce(F.col("created_at"), F.col("created_at_details.date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def posted_day() -> Column:
    return utc_date(posted_at())


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_instant(value) -> Column:
    """Literal timestamp of a UTC instant, given as text, date or datetime."""
    if isinstance(value, str):
        text = value.replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if "T" in text or " " in text else dt.date.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    else:
        delta = dt.datetime.combine(value, dt.time(), dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def posted_between_days(first, last) -> Column:
    """Rows posted on UTC days ``first`` .. ``last``.

    Written as ranges on the two raw timestamp columns so that the parquet
    reader can skip row groups; the exact day test follows.
    """
    first, last = as_date(first), as_date(last)
    lo, hi = utc_instant(first), utc_instant(last + dt.timedelta(days=1))
    created = F.col("created_at")
    fallback = F.col("created_at_details.date")
    ranged = ((created >= lo) & (created < hi)) | (created.isNull() & (fallback >= lo) & (fallback < hi))
    day = posted_day()
    return ranged & (day >= F.lit(first)) & (day <= F.lit(last))


def posted_on(day) -> Column:
    return posted_between_days(day, day)


def coordinates() -> Column:
    return F.col("geojson.coordinates")


def n_values(arr: Column) -> Column:
    """Array size with 0 for null."""
    return F.coalesce(F.size(arr), F.lit(0))


def has_point() -> Column:
    return n_values(coordinates()) >= 2


def lon() -> Column:
    """Longitude: element 0 of the landed pair; null without a point."""
    return F.when(has_point(), F.get(coordinates(), 0))


def lat() -> Column:
    """Latitude: element 1 of the landed pair; null without a point."""
    return F.when(has_point(), F.get(coordinates(), 1))


def in_box(box: Box, lon_col: Column | None = None, lat_col: Column | None = None) -> Column:
    """Point inside a box, edges included; a box with west > east wraps."""
    x = lon() if lon_col is None else lon_col
    y = lat() if lat_col is None else lat_col
    inside_lat = (y >= F.lit(box.swlat)) & (y <= F.lit(box.nelat))
    if box.swlng <= box.nelng:
        inside_lon = (x >= F.lit(box.swlng)) & (x <= F.lit(box.nelng))
    else:
        inside_lon = (x >= F.lit(box.swlng)) | (x <= F.lit(box.nelng))
    return F.coalesce(inside_lat & inside_lon, F.lit(False))


def large_url(url: Column) -> Column:
    """Large form of a photo URL: every 'square' becomes 'large'."""
    return F.replace(url, F.lit("square"), F.lit("large"))


def photo_urls() -> Column:
    """Large URLs of the photos in order, null URLs dropped, [] without photos."""
    urls = F.transform(F.col("photos"), lambda p: large_url(p["url"]))
    return F.coalesce(F.filter(urls, lambda u: u.isNotNull()), F.array().cast("array<string>"))


def first_image() -> Column:
    """Large URL of the first photo; null without photos."""
    return large_url(F.get(F.col("photos"), 0)["url"])


def is_copyright(url: Column) -> Column:
    return F.coalesce(F.lower(url).contains("copyright"), F.lit(False))


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))
