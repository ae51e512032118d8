"""Token-id files in Simple-8b words: as many ids as fit share a 64-bit word, whose top four bits tell how many.

A file is a run of blocks of BLOCK ids (the last one shorter), then an index and a fixed trailer:

    words of all blocks | escaped ids | words and escapes before each block | doc_id, null flag and end of each document | sizes

All numbers are little-endian. An id of more than 60 bits is an escape: its word
holds its place among the escaped ids. The offsets let a reader open any block,
and it decodes many blocks at once, one vector operation per place in a word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestwatch.llm.bpe import tokenizer_config
from pestwatch.llm.text import portions, read_table
from pestwatch.llm.token_files import open_store
from pestwatch.session import ship_package, work_dir

PAYLOAD = 60
BLOCK = 1024
READ_BLOCKS = 1024  # blocks that a reader decodes at once
# Ids in a word by selector; selector 0 marks an escaped id.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = PAYLOAD // COUNTS
TRAILER = 4  # numbers at the end of a file: blocks, documents, ids, escapes
MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII punctuation but the apostrophe, which can begin a token with letters
KNOWN_WORDS = 300_000  # beyond this many, a worker forgets the words that it has not met lately, to bound its memory


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For a word starting at each id, the selector that packs the most ids without leaving the id's block."""
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)  # may be one too many for ids beyond 53 bits, never too few
    left = BLOCK - np.arange(len(ids)) % BLOCK
    left[len(ids) // BLOCK * BLOCK :] -= -len(ids) % BLOCK
    best, widest, seen = (bits <= PAYLOAD).astype(np.uint8), bits.copy(), 1
    for selector in range(2, len(COUNTS)):
        for ahead in range(seen, COUNTS[selector]):
            np.maximum(widest[:-ahead], bits[ahead:], out=widest[:-ahead])
        seen = COUNTS[selector]
        fits = (widest <= WIDTHS[selector]) & (left >= seen)
        if not fits.any():
            break
        best[fits] = selector
    return best


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, escaped ids, and the number of words and escapes of each block."""
    ids = ids.astype(np.uint64)
    best = _selectors(ids)
    place, starts = np.arange(0, len(ids), BLOCK), []
    ends = np.minimum(place + BLOCK, len(ids))
    while len(place):  # the next word of every block
        starts.append(place)
        place = place + COUNTS[best[place]]
        inside = place < ends
        place, ends = place[inside], ends[inside]
    start = np.sort(np.concatenate(starts)) if starts else place
    selector = best[start]
    words = selector.astype(np.uint64) << np.uint64(PAYLOAD)
    for k in range(COUNTS[selector].max(initial=0)):
        at = np.flatnonzero((COUNTS[selector] > k) & (selector > 0))
        words[at] |= ids[start[at] + k] << (WIDTHS[selector[at]] * k).astype(np.uint64)
    escaped = np.flatnonzero(selector == 0)
    blocks = -(-len(ids) // BLOCK)
    sizes = np.stack([np.bincount(start // BLOCK, minlength=blocks), np.bincount(start[escaped] // BLOCK, minlength=blocks)], axis=1)
    words[escaped] = np.arange(len(escaped))
    return words, ids[start[escaped]], sizes


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of ``words``; places of escaped ids count from the first of ``escapes``."""
    selector = (words >> np.uint64(PAYLOAD)).astype(np.int64)
    counts = COUNTS[selector]
    start = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    for k in range(counts.max(initial=0)):
        at = np.flatnonzero(counts > k)
        width = WIDTHS[selector[at]].astype(np.uint64)
        ids[start[at] + k] = words[at] >> width * np.uint64(k) & (np.uint64(1) << width) - np.uint64(1)
    marks = np.flatnonzero(selector == 0)
    ids[start[marks]] = escapes[words[marks].astype(np.int64)]
    return ids


class PackedWriter:
    """Writes documents' ids to one open file."""

    def __init__(self, out):
        self.out, self.rest, self.n_ids = out, np.empty(0, np.uint64), 0
        self.escapes, self.sizes, self.names, self.ends = [], [], [], []

    def add(self, names: list[int | None], documents: list[np.ndarray]) -> None:
        self.names += names
        self.ends.append(self.n_ids + np.cumsum([len(d) for d in documents], dtype=np.int64))
        self.n_ids = int(self.ends[-1][-1])
        ids = np.concatenate([self.rest, *documents])
        whole = len(ids) // BLOCK * BLOCK
        self._pack(ids[:whole])
        self.rest = ids[whole:]

    def _pack(self, ids: np.ndarray) -> None:
        words, escapes, sizes = pack(ids)
        if len(escapes):
            words[words < len(escapes)] += np.uint64(sum(map(len, self.escapes)))  # only escapes have selector 0
        self.out.write(words.astype("<u8").tobytes())
        self.escapes.append(escapes)
        self.sizes.append(sizes)

    def close(self) -> None:
        self._pack(self.rest)
        escapes, sizes = np.concatenate(self.escapes), np.concatenate(self.sizes)
        offsets = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(sizes, axis=0)])
        named = np.array([[n or 0, n is None] for n in self.names], np.int64).reshape(-1, 2)
        index = np.column_stack([named, np.concatenate(self.ends)]) if self.names else named
        trailer = np.array([len(sizes), len(self.names), self.n_ids, len(escapes)], np.int64)
        for part in (escapes.astype("<u8"), offsets.astype("<i8"), index.astype("<i8"), trailer.astype("<i8")):
            self.out.write(part.tobytes())


def read_file(file, blocks: int = READ_BLOCKS) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents of a packed file in runs: their ids (None where null), the end of each in the run's tokens, and these tokens."""
    size = file.size()
    n_blocks, n_docs, _, n_escapes = np.frombuffer(file.read_at(8 * TRAILER, size - 8 * TRAILER), "<i8").tolist()
    lengths = [8 * n_escapes, 16 * (n_blocks + 1), 24 * n_docs]
    start = size - 8 * TRAILER - sum(lengths)
    escapes, offsets, index = (np.frombuffer(file.read_at(n, start + sum(lengths[:i])), "<i8") for i, n in enumerate(lengths))
    escapes, offsets, index = escapes.view("<u8"), offsets.reshape(-1, 2), index.reshape(-1, 3)
    done, first, rest = 0, 0, [np.empty(0, np.uint64)]
    for block in range(0, n_blocks, blocks):
        begin, end = offsets[block, 0], offsets[min(block + blocks, n_blocks), 0]
        rest.append(unpack(np.frombuffer(file.read_at(8 * (end - begin), 8 * begin), "<u8"), escapes))
        ready = np.searchsorted(index[:, 2], first + sum(map(len, rest)), "right")
        if ready > done:
            tokens, run = np.concatenate(rest), index[done:ready]
            yield [None if null else name for name, null, _ in run.tolist()], run[:, 2] - first, tokens
            rest, done, first = [tokens[run[-1, 2] - first :]], ready, run[-1, 2]
    if done < n_docs:  # documents without tokens at the end of a file
        yield [None if null else name for name, null, _ in index[done:].tolist()], index[done:, 2] - first, rest[-1]


def fold_case(text: bytes) -> bytes:
    """A UTF-8 text with A-Z in lower case, unless that could change its tokens.

    A few lower-case letters join an accent (first byte 0xCC) that their capitals do not, and ``<|`` begins special tokens.
    """
    return text if b"\xcc" in text or b"<|" in text else text.lower()


class WordIds:
    """Token ids from a tokenizer file through its own library, which sees each word once while it is remembered.

    It suits vocabularies that ignore case and drop white space: no token then spans two words.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.plain = Tokenizer.from_str(config), Tokenizer.from_str(config)
        self.plain.normalizer = None  # normalizing leaves ASCII words in lower case as they are
        for tokenizer in (self.tokenizer, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a run of letters or of marks
        self.is_last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Encode new words: those of ASCII letters, those with marks after the letters, and all others."""
        letters, marked, others = [], [], []
        for word in words:
            (letters if word.isalpha() else marked if word.rstrip(MARKS).isalpha() else others).append(word)
        self._learn_plain(letters, 1)
        self._learn_plain(marked, 2)
        self._learn_others(others)

    def _learn_plain(self, words: list[bytes], runs: int, together: int = 256) -> None:
        """Encode ASCII words that each have so many runs of letters or marks; the last token of a run tells where it ends."""
        if words:
            texts = [b" ".join(words[i : i + together]).lower().decode() for i in range(0, len(words), together)]
            ids = np.concatenate([np.array(t.ids, "<u4") for t in self.plain.encode_batch(texts, add_special_tokens=False)])
            raw, ends = ids.tobytes(), 4 * np.flatnonzero(self.is_last[ids])[runs - 1 :: runs] + 4
            self.known.update(zip(words, [raw[a:b] for a, b in pairwise([0, *ends.tolist()])], strict=True))

    def _learn_others(self, words: list[bytes], together: int = 256) -> None:
        """Encode words of any kind, many in one text; a token belongs to the word in which it starts."""
        groups = [[w.decode("utf-8", "replace") for w in words[i : i + together]] for i in range(0, len(words), together)]
        encoded = self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)
        ids: list[bytes] = []
        for group, tokens in zip(groups, encoded, strict=True):
            raw = np.array(tokens.ids, "<u4").tobytes()
            starts = np.fromiter(chain.from_iterable(tokens.offsets), np.int64)[::2]
            cuts = [0, *(4 * np.searchsorted(starts, np.cumsum([len(w) + 1 for w in group]))).tolist()]
            ids += [raw[a:b] for a, b in pairwise(cuts)]
        self.known.update(zip(words, ids, strict=True))

    def encode(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        """Ids of UTF-8 texts, each followed by the id ``end``."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        cut, last = [fold_case(text).split() for text in texts], np.array([end], "<u4").tobytes()
        new = set().union(*cut).difference(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        self.learn(list(new - again))
        return [np.frombuffer(b"".join([*map(self.known.__getitem__, words), last]), "<u4") for words in cut]


@lru_cache(maxsize=2)
def load(config: str) -> WordIds:
    """The encoder for a tokenizer file's content; a Python worker builds it once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordIds(config)


def write_packed(docs: DataFrame, folder: str, config: str, end: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, each text followed by ``end``, to packed files under ``folder``.

    Files hold ascending doc_ids, nulls first, and so do the rows within each; rows of equal doc_id are in no stated
    order. A null text counts as empty. The table ``folder``/files lists the files of finished tasks, in order: what
    a lost task left behind isn't read.
    """
    ship_package(docs.sparkSession)

    def write(batches):
        store, base = open_store(folder)
        store.create_dir(base)
        name, coder = f"{uuid.uuid4().hex}.s8b", load(config)
        with store.open_output_stream(f"{base}/{name}") as out:
            writer = PackedWriter(out)
            for batch in batches:
                names, texts = batch.column(0).to_pylist(), [t or b"" for t in batch.column(1).to_pylist()]
                for part in portions(texts):
                    writer.add(names[part], coder.encode(texts[part], end))
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "name": [name], "n_ids": [writer.n_ids]})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "part long, name string, n_ids long").write.parquet(f"{folder}/files")


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of packed files: doc_id, start (ids of all documents before it) and token_ids (unsigned 32-bit, little-endian)."""
    ship_package(spark)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, base = open_store(folder)
                with store.open_input_file(f"{base}/{row['name']}") as file:
                    first = row["first"]
                    for names, ends, tokens in read_file(file):
                        raw, starts = tokens.astype("<u4").tobytes(), np.concatenate([[0], ends[:-1]])
                        ids = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(first + starts), pa.array(ids, pa.binary())], ["doc_id", "start", "token_ids"])
                        first += int(ends[-1])

    files = spark.read.schema("part long, name string, n_ids long").parquet(f"{folder}/files")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per file
    files = files.select("part", "name", F.coalesce(before, F.lit(0)).alias("first"))
    return files.repartitionByRange(max(1, files.count()), "part").mapInArrow(read, "doc_id long, start long, token_ids binary")


def packed_documents(spark: SparkSession, folder: str, end: int = 2) -> DataFrame:
    """Write all documents to packed files and read back where each starts, its length and a checksum of its ids."""
    out = f"{work_dir(spark)}/packed-{uuid.uuid4().hex}"
    write_packed(read_table(spark, folder, "documents"), out, tokenizer_config(), end)
    length: Column = (F.octet_length("token_ids") / 4).cast("long")
    return read_packed(spark, out).select("doc_id", "start", length.alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
