"""Alignment of two tokenizers against a direct comparison of all token pairs; the rows are made up for the test."""

import hashlib
import itertools
import os
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from pestwatch.llm import alignment

TEXTS = [
    None, "", " ", "one", "The quick brown fox, the QUICK fox.", "The quick brown fox, the QUICK fox.", "naïve café 東京タワー 12345 🙂🙂",
    "tabs\tand\n\n  lines   end  ", "a▁b", "<|endoftext|> <s>[INST] plain", "x" * 5000, "don't can't won't " * 300, "\x00 odd \x1c bytes",
]


def spans(tokens):
    ends = list(itertools.accumulate(map(len, tokens)))
    return list(zip([0, *ends[:-1]], ends, strict=True)) if tokens else []


def direct(texts):
    """Every text's groups and links, found by comparing all tokens of one side with all of the other."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    side = alignment.Aligner(alignment.vocabulary_file("byte_bpe_50k.tiktoken"), alignment.vocabulary_file("piece_bpe_32k.model"))
    found = []
    for text in texts:
        a = left.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = side.right.encode(text) if text else []
        a_bytes, b_bytes = [side.left_bytes[i] for i in a], [side.right_bytes[i] for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append(([], [], [], []))
            continue
        sa, sb = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, x in zip(a, sa, strict=True) for j, y in zip(b, sb, strict=True) if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({e for _, e in sa} & {e for _, e in sb}):
            inside = [",".join(str(i) for i, s in zip(ids, marks, strict=True) if start <= s[0] < end) for ids, marks in ((a, sa), (b, sb))]
            groups.append("|".join(inside))
            start = end
        found.append((a, b, links, groups))
    return found


@pytest.mark.parametrize("frequent_pairs", [alignment.FREQUENT_PAIRS, 40, 0])
def test_equals_a_comparison_of_all_tokens(spark, frequent_pairs):
    rows = spark.createDataFrame([(i if i != 4 else None, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    files = alignment.vocabulary_file("byte_bpe_50k.tiktoken"), alignment.vocabulary_file("piece_bpe_32k.model")
    result = alignment.rate_links(alignment.align_documents(rows, *files), frequent_pairs).collect()
    found = direct(TEXTS)
    counts = Counter(link for _, _, links, _ in found for link in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = {
        (i if i != 4 else None): (len(a), len(b), ";".join(groups), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links))
        for i, (a, b, links, groups) in enumerate(found)
    }
    assert {r.doc_id: (r.n_left, r.n_right, r.groups, r.n_best, r.count_sum) for r in result} == expected
    assert expected[8][0] == 0 and expected[9][0] > 0


def test_no_documents(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    files = alignment.vocabulary_file("byte_bpe_50k.tiktoken"), alignment.vocabulary_file("piece_bpe_32k.model")
    assert alignment.rate_links(alignment.align_documents(rows, *files)).count() == 0


def test_repeated_windows_are_aligned_once():
    side = alignment.Aligner(alignment.vocabulary_file("byte_bpe_50k.tiktoken"), alignment.vocabulary_file("piece_bpe_32k.model"))
    side.align_texts([b"river bank river bank", b"bank river"])
    assert len(side.windows) == 2
    digest = hashlib.sha256(side.align_texts([b"river bank"])["groups"][0].as_py().encode()).hexdigest()
    assert len(side.windows) == 2 and len(digest) == 64


def test_new_windows_are_aligned_together(monkeypatch):
    side = alignment.Aligner(alignment.vocabulary_file("byte_bpe_50k.tiktoken"), alignment.vocabulary_file("piece_bpe_32k.model"))
    align, runs = alignment.align, []
    monkeypatch.setattr(alignment, "align", lambda *tokens: runs.append(len(tokens[0])) or align(*tokens))
    for texts in ([b"river bank", b"unbelievable riverbanks"], [b"bank river"], [b"an embankment", None, b""]):
        side.align_texts([t or b"" for t in texts])
    assert len(runs) == 2  # the second texts hold no new window
