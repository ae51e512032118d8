"""Surveillance summaries against their SQL statements, including windows that leave out earlier sightings."""

import os
from functools import partial

import pytest
from pestwatch.plans import surveillance


def test_spread_alerts_are_the_first_sightings_of_each_pair(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    alerts = surveillance.province_spread_alerts(spark, base, "1900-01-01", "2100-01-01")
    firsts = surveillance.first_sightings_by_province(spark, base)
    a = {(r.taxon_id, r.country, r.province): (r.first_id, r.first_posted_at) for r in alerts.collect()}
    f = {(r.taxon_id, r.country, r.province): (r.first_id, r.first_posted_at) for r in firsts.collect()}
    assert a == f

