import struct

from pestwatch.operators.photos import UNDECODABLE, decode
from pestwatch.sources.stored import snapshot


def test_refresh_replaces_a_stored_result_even_by_no_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    take = lambda source, **how: snapshot(spark, str(tmp_path), "2024-04-16", {"n": 7}, lambda: source, **how)
    assert take(rows).count() == 2
    assert take(rows.limit(1)).count() == 2
    assert take(rows.limit(0), refresh=True).count() == 0
    assert take(rows.limit(1)).count() == 1


def test_png_with_a_short_header_is_undecodable():
    # A made-up file: the signature, then a header chunk of four bytes.
    broken = b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 4) + b"IHDR" + bytes(8)
    assert decode(broken) == (None, UNDECODABLE)
