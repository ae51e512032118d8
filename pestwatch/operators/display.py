"""Display names of report columns and the three report layouts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Display name of each summary field, as printed in the mails.
SUMMARY_DISPLAY_NAMES = {
    "id": "Observation ID",
    "quality_grade": "Quality Grade",
    "name": "Common Name",
    "name_alt": "Scientific Name",
    "uri": "Observation URL",
    "image_urls": "Image URLs",
    "coordinates": "Coordinates",
    "created_at": "Posted On",
    "observed_at": "Observed On",
    "username": "User",
    "taxon_name": "Taxon Group",
    "taxon_id": "Taxon ID",
    "flagged_comments": "Flagged Comments",
    "flagged_terms": "Flagged Terms",
    "city": "City",
    "province": "Province",
    "country": "Country",
    "verdict": "ai_visionVerification",
}

# Report layouts, in column order: the US leg, the CA leg (US plus the verdict) and the comment report.
US_LAYOUT = (
    "Quality Grade", "Common Name", "Scientific Name", "City", "Province", "Observation URL", "Image URLs",
    "Posted On", "Observed On", "User", "Observation ID",
)
CA_LAYOUT = US_LAYOUT + ("ai_visionVerification",)
COMMENTS_LAYOUT = (
    "Flagged Comments", "Common Name", "Scientific Name", "City", "Province", "Observation URL", "Image URLs",
    "Posted On", "Flagged Terms",
)
# Columns printed as links.
LINKS = ("Observation URL", "Image URLs")


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = SUMMARY_DISPLAY_NAMES) -> DataFrame:
    """Apply display names; columns without one keep theirs.

    A mapping key that is not a column raises KeyError, and two columns
    mapped to one name raise ValueError. Keys absent from ``df`` are checked
    only when the mapping is given explicitly for this frame.
    """
    present = {k: v for k, v in mapping.items() if k in df.columns}
    if mapping is not SUMMARY_DISPLAY_NAMES:
        unknown = [k for k in mapping if k not in df.columns]
        if unknown:
            raise KeyError(f"no such columns: {unknown}")
    targets = list(present.values()) + [c for c in df.columns if c not in present]
    if len(set(targets)) != len(targets):
        raise ValueError("two columns would get the same name")
    return df.withColumnsRenamed(present)


def report_layout(df: DataFrame, layout: tuple[str, ...]) -> DataFrame:
    """Select the layout's columns in order from a frame with display names."""
    return df.select(*[f"`{c}`" for c in layout])
