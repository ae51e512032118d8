"""Packed token files: exact round trips, and the word-wise encoder against the tokenizer library on whole texts. Texts are made up."""

import io
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pestwatch.llm import packed_ids
from pestwatch.llm.bpe import tokenizer_config

TEXTS = [
    None, "", "Hello, World!", "don't ## <|endoftext|> x<|EndOfText|>y", "\x1c odd \x85 spaces\xa0here ΑΣ ΑΣ́ é", "a b " * 4000, "# #", "x" * 3000,
    "numbers 123 456", "Hello, World!", "東京 タワー", "  \n ",
]


def test_words_hold_every_id():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 60, 1023, 1024, 1025, 5000):
        for top in (1, 2, 1 << 15, 1 << 32, (1 << 63) + 5):
            ids = (rng.random(n) * top).astype(np.uint64)
            ids[rng.random(n) < 0.3] = 0
            ids[:2] = [(1 << 60) - 1, (1 << 64) - 1][: len(ids)]
            words, escapes, sizes = packed_ids.pack(ids)
            assert (packed_ids.unpack(words, escapes) == ids).all()
            assert sizes.sum(axis=0).tolist() == [len(words), len(escapes)]
    assert len(packed_ids.pack(np.zeros(60, int))[0]) == 1


def test_a_file_gives_back_its_documents():
    rng = np.random.default_rng(2)
    documents = [rng.integers(0, 1 << int(rng.integers(1, 64)), n, np.uint64) for n in (0, 5, 0, 3000, 1, 1024, 70, 0)]
    names = [None, 3, 4, 5, 6, 7, 8, 9]
    out = io.BytesIO()
    writer = packed_ids.PackedWriter(out)
    writer.add(names[:3], documents[:3])
    writer.add(names[3:], documents[3:])
    writer.close()
    for blocks in (1, 2, 100):
        found = [(name, ids) for got, ends, tokens in packed_ids.read_file(pa.PythonFile(io.BytesIO(out.getvalue()), "r"), blocks)
                 for name, ids in zip(got, np.split(tokens, ends)[: len(got)], strict=True)]
        assert [n for n, _ in found] == names
        assert all((a == b).all() and len(a) == len(b) for (_, a), b in zip(found, documents, strict=True))


def test_files_equal_the_library_in_order(spark, tmp_path):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    packed_ids.write_packed(docs, str(tmp_path / "ids"), tokenizer_config(), 2)
    library = Tokenizer.from_str(tokenizer_config())
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = packed_ids.read_packed(spark, str(tmp_path / "ids")).collect()
    assert sorted((r.doc_id, r.start, zlib.crc32(r.token_ids)) for r in found) == expected


def test_no_documents_and_unnamed_ones(spark, tmp_path):
    docs = spark.createDataFrame([(None, "one two"), (None, None), (1, "three")], "doc_id long, text string")
    for name, rows in (("none", docs.limit(0)), ("some", docs)):
        packed_ids.write_packed(rows, str(tmp_path / name), tokenizer_config(), 2)
        assert packed_ids.read_packed(spark, str(tmp_path / name)).count() == rows.count()
    assert packed_ids.read_packed(spark, str(tmp_path / "some")).where("doc_id IS NULL").count() == 2


def test_words_in_use_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packed_ids, "KNOWN_WORDS", 2)
    coder, learned = packed_ids.WordIds(tokenizer_config()), []
    learn = coder.learn
    monkeypatch.setattr(coder, "learn", lambda words: (learned.extend(words), learn(words)))
    for text in (b"the one two", b"The three four", b"THE five six"):
        coder.encode([text], 2)
    assert sorted(learned) == sorted(b"the one two three four five six".split())


def test_case_is_folded_only_where_tokens_stay_the_same():
    coder, library = packed_ids.WordIds(tokenizer_config()), Tokenizer.from_str(tokenizer_config())
    for text in ("H̱ J̌ T̈ W̊ Y̊", "İ İ KK", "A <|ENDOFTEXT|> B", "DON'T Stop'S", "ÀB ΑΣ"):
        found = coder.encode([text.encode()], 2)[0].tolist()
        assert found == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_plain_words_are_not_normalized(monkeypatch):
    coder, library, seen = packed_ids.WordIds(tokenizer_config()), Tokenizer.from_str(tokenizer_config()), []
    learn = coder._learn_others
    monkeypatch.setattr(coder, "_learn_others", lambda words: (seen.extend(words), learn(words)))
    text = "Plain words, (don't) café É. end.'s it's. a--b x<| |> !?... 7. Unbelievable!!"
    assert coder.encode([text.encode()], 2)[0].tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert sorted(seen) == sorted("(don't) café É. end.'s it's. a--b |> !?... 7.".encode().split())
