"""Stored reports after their input changed or a run was stopped: each must equal a fresh run."""

import os

import pytest
from pyspark.sql import functions as F

from pestwatch.plans import mails, reports
from pestwatch.sources import stored
from pestwatch.streaming import daily_report


def test_backfill_replaces_days_that_became_empty(spark, tmp_path, monkeypatch):
    columns = "report_date date, section string, row_no int, id long, province string"
    rows = spark.sql("SELECT DATE'2024-04-02' report_date, 'Insecta' section, 0 row_no, 7L id, '' province").to(spark.createDataFrame([], columns).schema)
    for found in (rows.limit(0), rows, rows.limit(0)):
        monkeypatch.setattr(reports, "us_leg_rows", lambda *_, found=found: found)
        assert reports.backfill_observation_reports(spark, str(tmp_path), "2024-04-01", "2024-04-03").collect() == found.collect()


def test_outbox_without_active_recipients_is_empty(spark, tmp_path, monkeypatch):
    # Made-up recipients and digest.
    people = spark.createDataFrame([("comments", " A@example.org", True)], "report string, email string, active boolean")
    mail = spark.sql("SELECT 'comments' report, DATE'2024-04-15' period_end, 'subject' subject, 'body' body")
    monkeypatch.setattr(mails, "report_digest", lambda *_: mail)
    for active, expected in ((False, []), (True, ["a@example.org"]), (False, [])):
        monkeypatch.setattr(mails, "read_table", lambda *_, active=active: people.withColumn("active", F.lit(active)))
        assert [r.email for r in mails.outbox_messages(spark, str(tmp_path), "2024-04-16").collect()] == expected


def test_stream_stopped_before_its_report_moves_a_row_to_its_new_day(spark, data_dir, tmp_path, monkeypatch):
    base, source, root = os.path.join(data_dir, "sf0.001"), f"{tmp_path}/landing", f"{tmp_path}/out"
    first = reports.us_leg_rows(spark, base, "2024-03-01", "2024-05-31").select("id", "report_date").first()
    landed = spark.read.parquet(f"{base}/observations.parquet")
    row = landed.where(F.col("id") == first.id).orderBy(F.desc("fetched_at")).limit(1).withColumn("created_at", F.lit(first.report_date).cast("timestamp"))
    row.coalesce(1).write.parquet(source)
    daily_report.daily_report_stream(spark, base, source, root)
    assert [r.report_date for r in daily_report.read_report(spark, root).collect()] == [first.report_date]

    later = row.withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 DAY")).withColumn("created_at", F.expr("created_at + INTERVAL 3 DAYS"))
    later.coalesce(1).write.mode("append").parquet(source)
    write = stored.overwrite_partitions

    def stop(df, path, partition_by):
        raise RuntimeError("stopped before the report")

    monkeypatch.setattr(stored, "overwrite_partitions", stop)
    with pytest.raises(Exception, match="stopped before the report"):
        daily_report.daily_report_stream(spark, base, source, root)
    monkeypatch.setattr(stored, "overwrite_partitions", write)
    daily_report.daily_report_stream(spark, base, source, root)
    assert [(r.report_date - first.report_date).days for r in daily_report.read_report(spark, root).collect()] == [3]
