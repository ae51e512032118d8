"""Row numbering, latest versions and de-duplication against plain windows."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pestwatch.operators.ordering import row_numbers
from pestwatch.operators.versions import dedupe_first, latest_versions, latest_where


@pytest.mark.parametrize("small_rows", [100_000, 0])
def test_row_numbers_equal_window(spark, small_rows):
    rnd = random.Random(3)
    # One hot group holds most rows; a null group is a group of its own.
    data = [(i, rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.choice(["x", "", "y", "z"])) for i in range(3000)]
    df = spark.createDataFrame(data, "id long, g string, p string").repartition(7)
    order = [F.col("p").asc(), F.col("id").asc()]
    got = {r["id"]: r["row_no"] for r in row_numbers(df, ["g"], order, small_rows=small_rows).collect()}
    w = Window.partitionBy("g").orderBy("p", "id")
    want = {r["id"]: r["rn"] - 1 for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
    glob = {r["id"]: r["row_no"] for r in row_numbers(df, [], [F.col("id").desc()], small_rows=small_rows).collect()}
    assert glob == {i: 2999 - i for i in range(3000)}


def landed(spark):
    rows = [
        (1, 10, 1, 0, "2024-04-01 00:00:00", "a"),
        (1, 11, 1, 0, "2024-04-02 00:00:00", "b"),
        (1, 11, 1, 0, "2024-04-02 00:00:00", "b"),  # the same page delivered twice
        (2, 12, 1, 5, "2024-04-03 00:00:00", "c"),
        (2, 13, 1, 1, "2024-04-03 00:00:00", "d"),  # tie on time: higher request wins
        (3, 14, 2, 0, "2024-04-01 00:00:00", "e"),
    ]
    return spark.createDataFrame(rows, "id long, request_id long, page int, position int, ts string, v string").withColumn(
        "fetched_at", F.to_timestamp("ts")
    ).drop("ts")


def test_latest_versions(spark):
    got = {r["id"]: r["v"] for r in latest_versions(landed(spark)).collect()}
    assert got == {1: "b", 2: "d", 3: "e"}


def test_latest_where_equals_filter_after_latest(spark):
    df = landed(spark)
    # Id 1 matches only in an older version, so it must not appear.
    keep = lambda d: d.filter(F.col("v").isin("a", "d", "e"))
    got = sorted((r["id"], r["v"]) for r in latest_where(df, keep).collect())
    want = sorted((r["id"], r["v"]) for r in keep(latest_versions(df)).collect())
    assert got == want == [(2, "d"), (3, "e")]


def test_dedupe_first_is_idempotent(spark):
    df = landed(spark)
    once = dedupe_first(df, ["fetched_at", "request_id", "page", "position"])
    twice = dedupe_first(once, ["fetched_at", "request_id", "page", "position"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["id"]: r["v"] for r in once.collect()} == {1: "a", 2: "c", 3: "e"}


@pytest.mark.parametrize("page,per_page", [(1, 50), (2, 200), (3, 7), (400, 200)])
def test_deep_pages_equal_top_k_pages(spark, data_dir, page, per_page):
    from pestwatch.plans import records

    base = os.path.join(data_dir, "sf0.01")
    top = sorted(map(tuple, records.observation_page(spark, base, page=page, per_page=per_page).collect()))
    numbered = sorted(map(tuple, records.observation_page(spark, base, page=page, per_page=per_page, top_k_rows=0).collect()))
    assert top == numbered
    assert [r[0] for r in top] == list(range((page - 1) * per_page + 1, (page - 1) * per_page + 1 + len(top)))


def test_hot_id_versions_equal_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for k in range(3000):
        # A third of all rows are versions (and repeated deliveries) of one observation.
        oid = 7 if k % 3 == 0 else rnd.randrange(100, 400)
        req, page, pos = rnd.randrange(1, 40), rnd.randrange(1, 5), rnd.randrange(0, 3)
        day = 1 + (req % 28)
        rows.append((oid, req, page, pos, f"2024-04-{day:02d} 00:00:00", f"v{oid}-{req}-{page}-{pos}"))
    rows += rows[:500]  # whole pages delivered twice
    df = spark.createDataFrame(rows, "id long, request_id long, page int, position int, ts string, v string").withColumn(
        "fetched_at", F.to_timestamp("ts")
    ).drop("ts").repartition(6)
    best = {}
    for oid, req, page, pos, ts, v in rows:
        key = (ts, req, page, pos)
        if oid not in best or key > best[oid][0]:
            best[oid] = (key, v)
    assert {r["id"]: r["v"] for r in latest_versions(df).collect()} == {k: v for k, (_, v) in best.items()}
    keep = lambda d: d.filter(F.col("page") >= 3)
    got = sorted((r["id"], r["v"]) for r in latest_where(df, keep).collect())
    want = sorted((k, v) for k, (key, v) in best.items() if key[2] >= 3)
    assert got == want
