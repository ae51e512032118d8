"""Alignment of two tokenizers' tokens: which token of one covers the same bytes as which of the other.

Each text is encoded whole by both. Where both have a token that starts with a
space at the same byte, the text is cut; as most words are one such window, its
alignment is remembered by its token ids and found again, not computed anew.
The new windows of many texts are aligned together.

Three passes: align all texts, count for each pair of tokens the documents that
link them, and rate every document's links by these counts. A bounded table of
the most frequent pairs goes to all tasks; the links of all other pairs, each of
them rare, are joined with their counts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import portions, read_table, stored
from pestwatch.session import ship_package

# How the byte-level vocabulary cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
PAIR = 1 << 20  # a pair of token ids is one number: left * PAIR + right
KNOWN_LINKS = 1_000_000  # a worker forgets its windows beyond this many links, to bound its memory
FREQUENT_PAIRS = 2_000_000  # pairs whose counts go to all tasks (18 MB)


def align(left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align two runs of tokens over the same bytes, of which sizes tell how many each token of a vocabulary has.

    Every token end, shared or not, ends one link, and a group ends where both runs have a token end. Gives the linked
    pairs of ids with the byte where each link ends, and the bytes where tokens of the left, of the right and groups end.
    """
    left_ends, right_ends = np.cumsum(left_sizes[left]), np.cumsum(right_sizes[right])
    ends = np.union1d(left_ends, right_ends)
    pairs = left[np.searchsorted(left_ends, ends)] * PAIR + right[np.searchsorted(right_ends, ends)]
    return pairs, ends, left_ends, right_ends, np.intersect1d(left_ends, right_ends, assume_unique=True)


class Windows(dict):
    """Numbers of known windows by their token ids (as 32-bit bytes of each side).

    An unknown window gets a number when asked for; ``align_new`` then aligns all of these at once.
    """

    def __init__(self, left_sizes: np.ndarray, right_sizes: np.ndarray):
        self.sizes, self.new = (left_sizes, right_sizes), []
        self.groups, self.n_groups, self.pairs, self.ends = [], array("q"), array("q"), array("q", [0])
        self.n_ids = max(len(left_sizes), len(right_sizes))
        self.written = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.n_ids)], pa.large_string())

    def __missing__(self, window: tuple[bytes, bytes]) -> int:
        self.new.append(window)
        number = self[window] = len(self)
        return number

    def align_new(self) -> None:
        """Note the groups of each new window as text (left ids, a bar and the right ids), their number, and all linked pairs."""
        if not self.new:
            return
        left, right = (np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in zip(*self.new, strict=True))
        last = np.cumsum([len(side) // 4 for side, _ in self.new]) - 1
        pairs, ends, left_ends, right_ends, group_ends = align(left, right, *self.sizes)
        upto = left_ends[last]  # bytes
        self.pairs.frombytes(pairs.tobytes())
        self.ends.frombytes((self.ends[-1] + np.searchsorted(ends, upto, "right")).tobytes())
        n_groups = np.diff(np.searchsorted(group_ends, upto, "right"), prepend=0)
        self.n_groups.frombytes(n_groups.tobytes())

        # Each id is written with the mark that follows it; taken in the order of the text, they lie there as one string.
        left_group, right_group = np.searchsorted(group_ends, left_ends), np.searchsorted(group_ends, right_ends)
        order = np.empty(len(left) + len(right), np.int64)
        order[np.arange(len(left)) + np.searchsorted(right_group, left_group)] = left + self.n_ids * (group_ends[left_group] == left_ends)
        mark = 2 * (group_ends[right_group] == right_ends) + np.isin(right_ends, upto, assume_unique=True)
        places = np.arange(len(right)) + np.searchsorted(left_group, right_group, "right")
        order[places] = right + self.n_ids * mark
        _, offsets, data = self.written.take(pa.array(order)).buffers()
        cuts = np.append(0, places[np.searchsorted(right_ends, upto)] + 1)
        starts = np.frombuffer(offsets, np.int64, len(order) + 1)[cuts]
        self.groups += pa.LargeStringArray.from_buffers(len(self.new), pa.py_buffer(starts), data).to_pylist()
        self.new = []


class Aligner:
    """Aligns texts between a byte-level vocabulary (left, as ranks) and a word-piece model (right, which adds a leading space)."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.left = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.left_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.left_bytes[i] = token
        pieces = [(self.right.id_to_piece(i), self.right.is_byte(i)) for i in range(self.right.get_piece_size())]
        self.right_bytes = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace(SPACE_MARK, " ").encode() for p, is_byte in pieces]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.left_bytes, self.right_bytes)]
        self.spaced = [np.array([t.startswith(b" ") for t in tokens]) for tokens in (self.left_bytes, self.right_bytes)]
        self.windows = Windows(*self.sizes)

    def _encode(self, text: bytes) -> tuple[list[int], list[int]]:
        """Ids of both sides; none where a side does not give back a space and the text, byte by byte."""
        if text:
            plain, whole = text.decode("utf-8", "replace"), b" " + text
            left, right = self.left.encode_ordinary(f" {plain}"), self.right.encode(plain)
            if b"".join(map(self.left_bytes.__getitem__, left)) == whole == b"".join(map(self.right_bytes.__getitem__, right)):
                return left, right
        return [], []

    def align_texts(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Token counts, groups and linked pairs (with how often each occurs) of each text."""
        encoded = [self._encode(text) for text in texts]
        counts = np.array([[len(left), len(right)] for left, right in encoded])
        tokens = [np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64, counts[:, side].sum()) for side in (0, 1)]
        # All texts lie one after another in both token runs, so their bytes are counted through; each begins with a space.
        starts = [np.cumsum(sizes[ids]) - sizes[ids] for sizes, ids in zip(self.sizes, tokens, strict=True)]
        anchors = np.intersect1d(*[s[spaced[ids]] for s, spaced, ids in zip(starts, self.spaced, tokens, strict=True)], assume_unique=True)
        raw = [ids.astype("<u4").tobytes() for ids in tokens]
        cuts = [[*(4 * np.searchsorted(s, anchors)).tolist(), len(r)] for s, r in zip(starts, raw, strict=True)]
        if len(self.windows.pairs) > KNOWN_LINKS:
            self.windows = Windows(*self.sizes)
        known = self.windows
        sides = [[r[a:b] for a, b in pairwise(cut)] for r, cut in zip(raw, cuts, strict=True)]
        number = np.fromiter(map(known.__getitem__, zip(*sides, strict=True)), np.int64, len(anchors))
        known.align_new()

        text_starts = np.cumsum(counts[:, 0]) - counts[:, 0]  # in tokens of the left side
        first = np.searchsorted(np.array(cuts[0][:-1], np.int64) // 4, [*text_starts, len(tokens[0])])
        groups = [known.groups[i] for i in number.tolist()]
        upto = np.concatenate([[0], np.cumsum(np.array(known.n_groups, np.int64)[number])])
        n_groups = upto[first[1:]] - upto[first[:-1]]
        pairs, times, ends = self._count_pairs(number, np.repeat(np.arange(len(texts)), np.diff(first)), len(texts))
        return {
            "n_left": pa.array(counts[:, 0]), "n_right": pa.array(counts[:, 1]), "n_groups": pa.array(n_groups),
            "groups": pa.array([";".join(groups[a:b]) for a, b in pairwise(first.tolist())], pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs)),
            "times": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times, pa.int32())),
        }

    def _count_pairs(self, number: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked pairs of each text with their occurrences, all texts in one run, and where each text ends in it."""
        known = len(self.windows.groups) + 1
        seen, repeats = np.unique(text * known + number, return_counts=True)
        text, number = np.divmod(seen, known)
        ends, flat = np.array(self.windows.ends, np.int64), np.array(self.windows.pairs, np.int64)
        sizes = ends[number + 1] - ends[number]
        place = np.repeat(ends[number] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        keys, where = np.unique(np.repeat(text, sizes) * PAIR**2 + flat[place], return_inverse=True)
        times = np.bincount(where, np.repeat(repeats, sizes), len(keys)).astype(np.int64)
        return keys % PAIR**2, times, np.searchsorted(keys, np.arange(n_texts + 1) * PAIR**2)


@lru_cache(maxsize=1)
def load(ranks: bytes, model: bytes) -> Aligner:
    """The aligner for two vocabulary files; a Python worker builds it once."""
    return Aligner(ranks, model)


def align_documents(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, n_left, n_right, n_groups, groups, pairs and times.

    ``groups`` holds the ids of each group, left and right parted by a bar, and a semicolon between groups. ``pairs`` are
    the distinct linked pairs of token ids, ``times`` their occurrences. A null or empty text has no tokens, nor has one
    that a side does not give back byte by byte. Repeated rows and null ids pass through.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            for part in portions(texts, 1 << 21):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[part], **load(ranks, model).align_texts(texts[part])})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    returns = f"doc_id {id_type}, n_left long, n_right long, n_groups long, groups string, pairs array<long>, times array<int>"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, returns)


def _look_up(keys: np.ndarray, values: np.ndarray, rows: int = 500):
    """For batches of (row_key, pairs, times): the sums over the pairs in ``keys`` (sorted), and the other pairs; ``rows`` at a time."""

    def rate(part: pa.RecordBatch) -> pa.RecordBatch:
        key, pairs, times = part.columns
        flat, weight = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        at = np.minimum(np.searchsorted(keys, flat), len(keys) - 1)
        found = keys[at] == flat
        count, best = np.divmod(np.where(found, values[at], 0), 2)
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
        rest = pa.array(np.concatenate([[0], np.cumsum(~found)])[ends], pa.int32())
        lists = [pa.ListArray.from_arrays(rest, pa.array(x[~found])) for x in (flat, weight)]
        return pa.RecordBatch.from_arrays([key, pa.array(total(best * weight)), pa.array(total(count * weight)), *lists], names=["row_key", "n_best", "count_sum", "rare", "rare_times"])

    return lambda batches: (rate(batch.slice(start, rows)) for batch in batches for start in range(0, len(batch), rows))


def rate_links(linked: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds to rows with ``pairs`` and ``times``: count_sum and n_best, over all links of the row; drops the two.

    A pair's count is the number of rows that hold it. ``count_sum`` adds up the counts of the links; ``n_best`` tells how
    many have the highest count of all pairs with their left token, ties included.
    """
    linked = stored(linked.withColumn("row_key", F.monotonically_increasing_id()))
    n, digits = F.col("n"), F.length(F.bin("n"))
    counts = stored(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    left = F.floor(F.col("pair") / PAIR)
    most = counts.groupBy(left.alias("left_id")).agg(F.max("n").alias("most"))  # one row per token of a vocabulary
    rated = counts.join(most, left == F.col("left_id")).select("pair", "n", (n == F.col("most")).alias("best"))

    # Pairs whose count has at least ``least`` binary digits are the frequent ones.
    least, held = 64, 0
    for size in counts.groupBy(digits.alias("digits")).count().orderBy(F.desc("digits")).collect():
        held += size["count"]
        if held > frequent_pairs:
            break
        least = size["digits"]
    table = rated.where(digits >= least).select("pair", (2 * n + F.col("best").cast("int")).alias("value")).orderBy("pair").toArrow()
    keys, values = (np.append(table[c].to_numpy(), last) for c, last in (("pair", np.iinfo(np.int64).max), ("value", 0)))
    returns = "row_key long, n_best long, count_sum long, rare array<long>, rare_times array<int>"
    looked_up = stored(linked.select("row_key", "pairs", "times").mapInArrow(_look_up(keys, values), returns))

    links = looked_up.select("row_key", F.explode(F.arrays_zip("rare", "rare_times")).alias("l")).select("row_key", F.col("l.rare").alias("pair"), "l.rare_times")
    links = links.join(rated.where(digits < least), "pair")
    rest = links.groupBy("row_key").agg(F.sum(F.col("n") * F.col("rare_times")).alias("rest_sum"), F.sum(F.col("best").cast("int") * F.col("rare_times")).alias("rest_best"))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    sums = looked_up.join(rest, "row_key", "left").select("row_key", plus("n_best", "rest_best"), plus("count_sum", "rest_sum"))
    return linked.drop("pairs", "times").join(sums, "row_key").drop("row_key")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names; read on the driver, under 1 MB."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary meet in every document, and how usual its links are."""
    aligned = align_documents(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_left") > 0, F.sha2("groups", 256)).otherwise("")
    links = F.col("n_left") + F.col("n_right") - F.col("n_groups")  # every token end, shared or not, ends one link
    rated = rate_links(aligned.select("doc_id", "n_left", "n_right", "n_groups", links.alias("n_links"), digest.alias("groups_sha256"), "pairs", "times"))
    return rated.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
