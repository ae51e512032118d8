"""The daily report against its own building blocks, each of which has a SQL statement of its result."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from pestwatch import config
from pestwatch.functions import columns as C
from pestwatch.plans import photo_screening, records, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_is_made_of_its_legs(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    day = C.as_date(config.DEFAULT_AS_OF) - dt.timedelta(days=1)
    report = reports.observation_report(spark, base).collect()
    assert report, "the day should have report rows"
    assert all(r["report_date"] == day for r in report)

    us = {(r["section"], r["row_no"], r["id"], r["province"]) for r in reports.us_leg_report(spark, base, day).collect()}
    assert {(r["section"], r["row_no"], r["id"], r["province"]) for r in report if r["leg"] == "US"} == us

    ca_leg = reports.ca_leg_report(spark, base, day)
    cols = ca_leg.columns
    ca = sorted(tuple(r) for r in ca_leg.collect())
    assert sorted(tuple(r[c] for c in cols) for r in report if r["leg"] == "CA") == ca

    for r in report:
        prefix = "US iconic_taxa: " if r["leg"] == "US" else "iconic_taxa: "
        assert r["title"] == prefix + r["section"]

    groups = defaultdict(list)
    for r in report:
        groups[(r["leg"], r["section"])].append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r["row_no"])
        assert [r["row_no"] for r in rows] == list(range(len(rows)))
        keys = [(r["province"], r["id"]) for r in rows]
        assert keys == sorted(keys)
        assert len({r["id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ca_leg_ids_and_verdicts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    day = C.as_date(config.DEFAULT_AS_OF) - dt.timedelta(days=1)
    verified = {r["id"]: r["verdict"] for r in photo_screening.verify_targets(spark, base, day).collect()}
    kept = {r["id"] for r in records.exclude_lookalikes(spark, base).collect()}
    rescued = {r["id"]: r["verdict"] for r in photo_screening.rescue_lookalikes(spark, base, day).collect()}
    placed = {r["id"] for r in records.geocode_observations(spark, base).collect() if r["country"] in ("ca", "us")}
    listed = {i: v for i, v in verified.items() if i in kept}
    expected = {i: v for i, v in rescued.items() if i not in listed}
    expected.update(listed)
    expected = {i: v for i, v in expected.items() if i in placed}
    got = {r["id"]: r["verdict"] for r in reports.ca_leg_report(spark, base, day).collect()}
    assert got == expected
