"""The taxon filter gives the same rows whether the list is inlined or joined."""

import os

import pytest

from pestwatch.operators import filters, watchlists
from pestwatch.sources.tables import read_table

ROWS = [
    (1, (10, [1, 2, 3])),        # listed itself
    (2, (11, [1, 2, 5])),        # listed ancestor
    (3, (12, None)),             # no ancestry, not listed
    (4, (None, [5, 7])),         # no taxon id, listed ancestor
    (5, None),                   # no taxon at all
    (6, (10, [1, 2, 3])),        # same lineage as row 1
    (6, (10, [1, 2, 3])),        # a repeated row stays repeated
    (7, (13, [])),               # empty ancestry
    (8, (14, [99, 98])),         # nothing listed
]
SCHEMA = "id bigint, taxon struct<id: bigint, ancestor_ids: array<bigint>>"


def picked(df):
    return sorted((r["id"], r["matched_by"]) for r in df.collect())


@pytest.mark.parametrize("ids", [[10, 5], [10, 10, 5, None], [], [13]])
def test_joined_path_equals_inline_path(spark, ids):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    listed = spark.createDataFrame([(i,) for i in ids], "taxon_id bigint")
    inline = picked(filters.of_taxa(obs, listed))
    joined = picked(filters.of_taxa(obs, listed, max_inline=0))
    assert inline == joined


def test_inline_path_by_hand(spark):
    obs = spark.createDataFrame(ROWS, SCHEMA)
    listed = spark.createDataFrame([(10,), (5,)], "taxon_id bigint")
    assert picked(filters.of_taxa(obs, listed)) == [
        (1, "self"), (2, "ancestor"), (4, "ancestor"), (6, "self"), (6, "self"),
    ]


def test_joined_path_on_odd_tables(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    obs = read_table(spark, base, "observations")
    listed = watchlists.ca_watchlist_ids(read_table(spark, base, "project_responses"))
    cols = ["id", "fetched_at", "request_id", "page", "position", "matched_by"]
    inline = sorted(map(tuple, filters.of_taxa(obs, listed).select(*cols).collect()))
    joined = sorted(map(tuple, filters.of_taxa(obs, listed, max_inline=0).select(*cols).collect()))
    assert inline and inline == joined
