"""Comment cleaning and alert-term matching on hand-made comments."""

import pytest
from pyspark.sql import functions as F

from pestwatch.functions.text import clean_text, find_terms

# (comment, cleaned, matches): comments made up for the test.
VECTORS = [
    ("Great observation! 👍", "great observation", []),
    ("Nice find! 🎉 This is amazing!!!", "nice find  this is amazing", []),
    ("Wow! Another rare species! 🦁🐾", "wow another rare species", []),
    ("Première mention à Québec!", "première mention à québec", []),
    ("新種 new 한글", "new", ["new"]),
    ("first-record", "firstrecord", []),
    ("\tBrand-new!\n", "brandnew", []),
    ("first\nrecord", "first\nrecord", []),
    ("C.F.I.A.", "cfia", ["cfia"]),
    ("new species", "new species", ["new"]),
    ("new specie here", "new specie here", ["new specie"]),
    ("Brand new, first record", "brand new first record", ["brand new", "first record"]),
    ("renewed", "renewed", []),
    ("énew", "énew", []),
    ("new new", "new new", ["new", "new"]),
    ("!!!", "", []),
    ("FIRST RECORD for the county?", "first record for the county", ["first record"]),
    ("Reported to the Canadian Food Inspection Agency", "reported to the canadian food inspection agency",
     ["canadian food inspection agency"]),
    ("first canadian record", "first canadian record", ["first canadian"]),
    ("new_species", "new_species", []),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(VECTORS)], "i int, body string")
    rows = df.select("i", clean_text(F.col("body")).alias("c")).withColumn("m", find_terms(F.col("c"))).collect()
    return {r["i"]: (r["c"], r["m"]) for r in rows}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_clean_and_match(cleaned, i):
    _, want_clean, want_terms = VECTORS[i]
    got_clean, got_terms = cleaned[i]
    assert got_clean == want_clean
    assert got_terms == want_terms


def test_null_body_and_empty_lexicon(spark):
    df = spark.createDataFrame([(None,), ("new",)], "body string")
    rows = df.select(clean_text(F.col("body")).alias("c"), find_terms(F.col("body"), []).alias("m")).collect()
    assert rows[0]["c"] is None
    assert [r["m"] for r in rows] == [[], []]
