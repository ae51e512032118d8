"""Batches, snapshots and streams: idempotent, restartable, equal to the batch jobs."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pestwatch.operators.versions import latest_versions
from pestwatch.plans import ingest
from pestwatch.sources.stored import snapshot


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pestwatch-test-")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_in_any_order_and_repeated_ones_give_the_latest_versions(spark, data_dir, scratch, folder):
    obs = spark.read.parquet(os.path.join(data_dir, folder, "observations.parquet"))
    early = F.col("fetched_at") < F.lit("2024-04-10").cast("timestamp")
    for batch, rows in ((1, obs.where(~early)), (0, obs.where(early)), (1, obs.where(~early))):
        ingest.load_batch(rows, scratch, batch)
    slot = ["id", "fetched_at", "request_id", "page", "position"]
    expected = latest_versions(ingest.split_valid(obs)[0]).select(slot)
    assert sorted(ingest.current_state(spark, scratch).select(slot).collect()) == sorted(expected.collect())


def test_a_stopped_batch_is_replaced_when_it_comes_again(spark, data_dir, scratch):
    obs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "observations.parquet"))
    ingest.load_batch(obs.where("id % 2 = 0"), scratch, 0)
    ingest.load_batch(obs.where("id % 2 = 1"), scratch, 1)
    before = ingest.current_state(spark, scratch).count()
    for file in glob.glob(f"{scratch}/records/batch=1/*/*.parquet")[::2]:  # as if only a part had been written
        os.remove(file)
    assert ingest.current_state(spark, scratch).count() < before
    ingest.load_batch(obs.where("id % 2 = 1"), scratch, 1)
    assert ingest.current_state(spark, scratch).count() == before


def test_no_batch_yet_and_an_empty_one(spark, data_dir, scratch):
    assert ingest.current_state(spark, f"{scratch}/none").count() == 0
    obs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "observations.parquet"))
    ingest.load_batch(obs.limit(0), scratch, 0)
    assert ingest.current_state(spark, scratch).count() == 0


def test_broken_pages_and_invalid_records_are_rejected_once(spark, scratch):
    # Made up for the test: a good page, one with an invalid record, a cut one, a repeated one and one without results.
    record = '{"position": %d, "id": %d, "fetched_at": "2024-04-01T10:00:00.000001Z", "uri": "u", "comments": [{"id": 1, "body": %s}]}'
    good = '{"request_id": 1, "page": 1, "results": [' + record % (0, 10, '"a\\nb"') + "," + record % (1, 11, "null") + "]}"
    lines = [good, good[:90], good, '{"request_id": 2, "page": 1, "results": []}']
    source, root = f"{scratch}/lines", f"{scratch}/table"
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(source)
    for _ in range(2):
        state = ingest.ingest_pages(spark, source, root).collect()
        assert [(r.id, r.comments, r.fetched_at.microsecond) for r in state] == [(10, ["a\nb"], 1)]
        assert [(r.line, r.reason) for r in spark.read.parquet(f"{root}/broken_pages").collect()] == [(good[:90], "no_complete_json")]
        assert [(r.id, r.reason) for r in spark.read.parquet(f"{root}/rejects").collect()] == [(11, "null_comment_body")]
    with pytest.raises(ValueError, match="broken page"):
        ingest.ingest_pages(spark, source, f"{scratch}/strict", strict=True)
    spark.createDataFrame([(good,)], "value string").write.text(f"{scratch}/whole")
    with pytest.raises(ValueError, match="rejected record 11"):
        ingest.ingest_pages(spark, f"{scratch}/whole", f"{scratch}/strict", strict=True)
    assert not os.path.exists(f"{scratch}/strict")


def test_snapshot_reuses_only_non_empty(spark, scratch):
    calls = []

    def compute(n):
        def run():
            calls.append(n)
            return spark.range(n).withColumnRenamed("id", "x")
        return run

    assert snapshot(spark, scratch, "2024-04-16", {"p": 1}, compute(0)).count() == 0
    assert snapshot(spark, scratch, "2024-04-16", {"p": 1}, compute(3)).count() == 3
    assert snapshot(spark, scratch, "2024-04-16", {"p": 1}, compute(5)).count() == 3
    assert snapshot(spark, scratch, "2024-04-16", {"p": 2}, compute(4)).count() == 4
    assert calls == [0, 3, 4]


def landed_in_files(spark, data_dir, scratch, n=5):
    """The landed table rewritten as several files, so a stream sees several batches."""
    obs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "observations.parquet"))
    obs.repartition(n, "request_id").write.parquet(f"{scratch}/all")
    return sorted(glob.glob(f"{scratch}/all/*.parquet"))
