"""Byte-pair encoding and decoding with a public word-level vocabulary.

Merges follow a segment tree over the ranks of adjacent pairs: its root names
the leftmost pair of lowest rank, and a merge changes three leaves, each in
logarithmic time. Numpy runs the trees of all words of a batch that are not
yet known side by side, so one step merges one pair in every word.

Letters that Unicode gained in its latest versions may be cut differently than
by a tokenizer library built with older character tables.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import per_text, read_table
from pestwatch.session import ship_package

NONE = np.iinfo(np.int64).max
KNOWN_WORDS = 200_000  # a worker forgets its words beyond this many, to bound its memory
# What the vocabulary's own configuration asks for: white space to blanks, then these pieces.
SPACE = r"\p{White_Space}"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where it is printable Latin-1, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file with a BPE model that marks word ends."""

    def __init__(self, config: str):
        spec = json.loads(config)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols])
        self.final = np.array([vocab[s + end] for s in symbols])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs])
        self.size, self.order = size, np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.order], np.array([vocab[a + b] for a, b in pairs])
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or NONE; a symbol of -1 stands for no symbol."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], NONE)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols`` (words by places, -1 after the end) until no pair can be merged; -1 marks freed places."""
        n, places = symbols.shape
        leaves = 1 << max(0, places - 1).bit_length()
        after = np.tile(np.arange(1, places + 2), (n, 1))  # the next place in use; the column past the end is a dummy
        before = np.tile(np.arange(-1, places), (n, 1))
        symbols = np.concatenate([symbols, np.full((n, 1), -1)], axis=1)
        tree = np.full((n, 2 * leaves), NONE)
        value = lambda ranks, place: np.where(ranks == NONE, NONE, ranks * leaves + place)
        tree[:, leaves : leaves + places] = value(self._ranks(symbols[:, :-1], symbols[:, 1:]), np.arange(places))
        for level in range(leaves.bit_length() - 2, -1, -1):
            first = 1 << level
            tree[:, first : 2 * first] = np.minimum(tree[:, 2 * first : 4 * first : 2], tree[:, 2 * first + 1 : 4 * first : 2])
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            rank, place = np.divmod(tree[rows, 1], leaves)
            gone, prior = after[rows, place], before[rows, place]
            beyond = np.minimum(after[rows, gone], places)
            symbols[rows, place], symbols[rows, gone] = self.merged[rank], -1
            after[rows, place], before[rows, beyond] = beyond, place
            has_prior = prior >= 0
            prior = np.where(has_prior, prior, place)
            tree[rows, leaves + gone] = NONE
            tree[rows, leaves + place] = value(self._ranks(symbols[rows, place], symbols[rows, beyond]), place)
            ranks = self._ranks(symbols[rows, prior], symbols[rows, after[rows, prior]])
            tree[rows, leaves + prior] = value(ranks, prior)
            node, r = leaves + np.stack([gone, place, prior], axis=1), rows[:, None]
            while node[0, 0] > 1:
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            rows = rows[tree[rows, 1] != NONE]
        return symbols[:, :-1]

    def learn(self, words: set[str]) -> None:
        """Encode new words together, those of similar length in one array."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            by_length.setdefault((len(raw) - 1).bit_length(), []).append((word, raw))
        for width, group in by_length.items():
            step = max(1, (1 << 20) >> width)
            for start in range(0, len(group), step):
                part = group[start : start + step]
                lengths = np.array([len(raw) for _, raw in part])
                used = np.arange(lengths.max()) < lengths[:, None]
                symbols = np.full(used.shape, -1)
                symbols[used] = self.inner[np.frombuffer(b"".join(raw for _, raw in part), np.uint8)]
                symbols[np.arange(len(part)), lengths - 1] = self.final[[raw[-1] for _, raw in part]]
                merged = self._merge(symbols)
                left = merged >= 0
                ids, ends = merged[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
                begin = 0
                for (word, _), end in zip(part, ends.tolist(), strict=True):
                    self.known[word] = ids[begin:end]
                    begin = end

    def pieces(self, text: str) -> list[str]:
        """The words of a text as the vocabulary cuts them; special tokens stay whole."""
        out = []
        for part in self.specials.split(text) if self.specials and "<|" in text else [text]:
            if part in self.special:
                out.append(part)
            else:  # letters are lower-cased one by one, so a final capital sigma gets no form of its own
                out += PIECES.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(text) for text in texts]
        if len(self.known) > KNOWN_WORDS or not self.known:
            self.known = {word: np.array([i], "<u4").tobytes() for word, i in self.special.items()}
        self.learn({word for words in cut for word in words} - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by blanks: the vocabulary file names no decoder that would join them closer."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(config: str) -> WordBpe:
    """The encoder for a tokenizer file's content; a Python worker builds it once."""
    return WordBpe(config)


def _portions(texts: list[bytes], size: int = 1 << 22):
    """Runs of texts of about ``size`` bytes, so that a worker holds the words of a few at a time."""
    part, held = [], 0
    for text in texts:
        part.append(text.decode("utf-8", "replace"))
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def encode_texts(column: Column, config: str) -> Column:
    """Token ids of a text column as binary (little-endian unsigned 32-bit); a null text counts as empty."""
    return per_text(lambda texts: pa.array([ids for part in _portions(texts) for ids in load(config).encode(part)], pa.binary()), "binary")(column)


def digest_texts(column: Column, config: str) -> Column:
    """Encode a text column and decode the ids again; a struct of the token count and the digests of both."""

    def digests(texts: list[bytes]) -> dict[str, list]:
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        bpe = load(config)
        for part in _portions(texts):
            for ids in bpe.encode(part):
                out["n_tokens"].append(len(ids) // 4)
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        return {"n_tokens": pa.array(out["n_tokens"], pa.int64()), **{c: pa.array(out[c], pa.string()) for c in ("ids_sha256", "decoded_sha256")}}

    return per_text(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")(column)


def tokenizer_config(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names; read on the driver, under 2 MB."""
    import os
    from pathlib import Path

    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text()


def encode_documents(docs: DataFrame, config: str) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n_tokens, token_ids); repeated rows and null ids pass through."""
    ship_package(docs.sparkSession)
    encoded = docs.select("doc_id", encode_texts(F.col("text"), config).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.col("ids").alias("token_ids"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    ship_package(spark)
    return read_table(spark, folder, "documents").select("doc_id", digest_texts(F.col("text"), tokenizer_config()).alias("d")).select("doc_id", "d.*")
