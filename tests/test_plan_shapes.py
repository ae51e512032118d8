"""Physical plans keep hot keys map-side and avoid nested loops: the shapes that make the jobs hold at scale."""

import os

from pyspark.sql import functions as F

from pestwatch.operators import filters, watchlists
from pestwatch.operators.versions import latest_versions, latest_where
from pestwatch.plans import landings, surveillance
from pestwatch.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_limit_each_id_before_the_shuffle(spark, data_dir):
    obs = read_table(spark, os.path.join(data_dir, "sf0.001"), "observations")
    assert "WindowGroupLimit" in plan(latest_versions(obs))


def test_latest_where_folds_landing_keys_map_side(spark, data_dir):
    obs = read_table(spark, os.path.join(data_dir, "sf0.001"), "observations")
    p = plan(latest_where(obs, lambda df: df.filter(F.col("comments_count") > 0)))
    assert "partial_max" in p
    assert "GreaterThan(comments_count,0)" in p


def test_long_taxon_lists_join_on_keys(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    obs = read_table(spark, base, "observations")
    listed = watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses"))
    p = plan(filters.of_taxa(obs, listed, max_inline=0))
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert "HashJoin" in p or "SortMergeJoin" in p


def test_spread_alerts_fold_sightings_before_the_shuffle(spark, data_dir):
    p = plan(surveillance.province_spread_alerts(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in p and "partial_min_by" in p
    assert "NestedLoop" not in p and "Cartesian" not in p


def test_repeated_landings_fold_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landings, "ROWS_PER_TASK", 3)
    comments = lambda n: None if n is None else [{"body": "seen"}] * n
    landed = [  # id, request_id, page, position, quality_grade, comments
        (1, 1, 1, 1, "research", None), (1, 1, 1, 1, "research", None),
        (2, 1, 1, 2, None, 0), (2, 1, 2, 1, None, None), (2, 2, 1, 1, None, 0),
        (3, 1, 1, 3, None, 1), (3, 3, 1, 1, "research", 1),
        (4, 1, 1, 4, "casual", 1), (4, 3, 1, 2, "casual", 2),
        (5, 1, 1, 5, "casual", 1), (5, 3, 1, 3, "research", 1),
        (6, 1, 1, 6, "casual", 1),
    ]
    schema = "id long, request_id long, page int, position int, quality_grade string, comments array<struct<body: string>>"
    spark.createDataFrame([(*row[:5], comments(row[5])) for row in landed], schema).write.parquet(f"{tmp_path}/observations.parquet")
    found = landings.duplicate_landings(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 1, False), (2, 3, 3, 2, False), (3, 2, 2, 2, True), (4, 2, 2, 2, True), (5, 2, 2, 2, True)]
    assert "Expand" not in plan(found)
    assert found.rdd.getNumPartitions() == 5
