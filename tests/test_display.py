"""Display names and report layouts."""

import pytest

from pestwatch.operators.display import CA_LAYOUT, US_LAYOUT, rename_columns, report_layout


def test_rename_and_layout(spark):
    cols = ["quality_grade", "name", "name_alt", "city", "province", "uri", "image_urls", "created_at",
            "observed_at", "username", "taxon_name", "id", "verdict", "extra"]
    df = spark.createDataFrame([tuple(f"v{i}" for i in range(len(cols)))], ", ".join(f"{c} string" for c in cols))
    named = rename_columns(df)
    assert "extra" in named.columns and "Observation ID" in named.columns
    assert tuple(report_layout(named, US_LAYOUT).columns) == US_LAYOUT
    assert tuple(report_layout(named, CA_LAYOUT).columns)[-1] == "ai_visionVerification"


def test_rename_refuses_unknown_and_duplicate(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(KeyError):
        rename_columns(df, {"c": "C"})
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "b"})
    assert rename_columns(df.limit(0), {"a": "A"}).columns == ["A", "b"]
