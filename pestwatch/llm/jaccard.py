"""Exact near-duplicate classes: all pairs of texts whose word shingles overlap by a Jaccard similarity.

The search follows a token-group matrix. Similar documents are put into groups
of bounded size, whose members are linked first; then groups are joined through
one representative each. What is left to compare are documents of different
classes, grouped by class: a matrix notes which shingles occur in which group,
and two groups meet only if they share as many as a link between them must have.
For a query document, its overlap with the union of a group bounds its
similarity to all members; only the groups that qualify are opened and compared
exactly. The shingles looked at are the first ones of each document in an order
common to all, of which every similar pair shares a known part.

Passages that many documents share would make all of these meet. But documents
without a rare shingle in common are similar only if common shingles make up most
of each. So common shingles count for such documents alone, and all others meet
on rare shingles.

Copies with equal shingle sets count as one document throughout, and only the
links that connect a class leave a task, never all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pestwatch.llm.components import connected_components
from pestwatch.llm.text import per_text, read_table, stored
from pestwatch.session import broadcast_if_small, lean_jobs, ship_package

SHINGLE, PERCENT = 5, 75  # words of a shingle; least similarity of a link in percent
EXTRA = 5  # percent of a document's shingles that are looked at beyond the least, to demand more than one in common
GROUP_SIZE, GROUP_SHINGLES = 256, 200_000  # documents and shingles of a group, on average
COMMON_SHINGLES = 100_000  # the most common shingles, which are looked at last; the bound affects speed only
COMMON_COUNT = 50  # how often a shingle must be seen to count as common; affects speed only
CANDIDATE_ROWS = 1_000_000  # of 16 bytes: the most that is broadcast to find candidate texts again
COUNTED_AT_ONCE = 1 << 21  # shingles that a task gathers before it counts them
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    ordered, new = np.sort(values), np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in order, all at once.

    A word's hash is a polynomial of its bytes: the difference of two running
    sums over the text, moved to the same power wherever the word stands.
    """
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(inside[1:] != inside[:-1])  # the last byte before each word, then the last one of it
    before, last = edges[::2], edges[1::2]
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(len(data), _BASE)))
    hashed = (sums[last] - sums[before]) * np.cumprod(np.full(len(data), _INVERSE))[before]
    hashed = (hashed ^ (hashed >> np.uint64(32))) * _MIX
    return hashed ^ (hashed >> np.uint64(29))


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; a shorter text is one shingle, an empty one has none."""
    codes = word_hashes(text.lower())
    hashed = codes[: max(1, len(codes) - SHINGLE + 1)].copy()
    if not len(codes):
        return hashed
    for i in range(1, min(SHINGLE, len(codes))):
        hashed = hashed * _MIX + codes[i : i + len(hashed)]
    return distinct(hashed)[0]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64))


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents share, counted over all of them; what a task meets once among many is left out."""

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = distinct(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        return pa.RecordBatch.from_pydict({"shingle": found[n > 1].view(np.int64), "n": n[n > 1]})

    def count(batches):
        sets, held = [], 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(shingle_set(text.as_py() or b""))
                held += len(sets[-1])
                if held >= COUNTED_AT_ONCE:
                    yield often(sets)
                    sets, held = [], 0
        yield often(sets)

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_COUNT).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(np.array([r.shingle for r in top.collect()], np.int64).view(np.uint64))


def _signature(common: np.ndarray):
    """Column function: class key, number of shingles, whether common ones could do for a link, and the first ones when common ones go last."""

    def sign(texts: list[bytes]) -> dict:
        keys, sizes, covered, firsts = [], [], [], []
        for text in texts:
            s = shingle_set(text)
            last = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
            need = -(-PERCENT * len(s) // 100)
            firsts.append(np.concatenate([s[~last], s[last]])[: len(s) - need + -(-EXTRA * len(s) // 100)] if len(s) else s)
            keys.append(np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64) if len(s) else None)
            sizes.append(len(s))
            covered.append(bool(last.sum() >= need))
        return {"key": pa.array(keys, pa.int64()), "n": pa.array(sizes, pa.int64()), "covered": pa.array(covered, pa.bool_()), "first": _lists(firsts)}

    return per_text(sign, "key long, n long, covered boolean, first array<long>")


def _shared(batches):
    """Of rows (shingle, key, n) sorted by shingle and key: one per pair, where the shingle has at least two keys."""
    held = None  # the last row so far, and whether it is already known to share its shingle
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy() for i in range(3)])
        known = np.zeros(rows.shape[1], bool)
        if held is not None:
            rows, known = np.concatenate([held[0], rows], axis=1), np.append(held[1], known)
        new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        rows, known = rows[:, new], known[new]
        same = rows[0, 1:] == rows[0, :-1]
        known |= np.append(False, same) | np.append(same, False)
        held, out = (rows[:, -1:], known[-1:]), rows[:, :-1][:, known[:-1]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), names=["shingle", "key", "n"])
    if held is not None and held[1][0]:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held[0])), names=["shingle", "key", "n"])


def similar_pairs(queries: list[np.ndarray], members: list[np.ndarray]) -> np.ndarray:
    """Matrix of which query sets link to which member sets of a group.

    The overlap with the group's union is an upper bound of the overlap with
    each member, so queries below the threshold there never open the group.
    """
    linked = np.zeros((len(queries), len(members)), bool)
    union = distinct(np.concatenate(members))[0]
    inside = [q[union[np.minimum(np.searchsorted(union, q), len(union) - 1)] == q] for q in queries]
    open_for = np.array([i for i, q in enumerate(queries) if 100 * len(inside[i]) >= PERCENT * len(q)], np.int64)
    if not len(open_for):
        return linked
    seen = distinct(np.concatenate([inside[i] for i in open_for]))[0]
    left = [inside[i] for i in open_for]
    right = [m[seen[np.minimum(np.searchsorted(seen, m), len(seen) - 1)] == m] for m in members]
    overlap = np.zeros((len(left), len(right)), np.float32)

    def matrix(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(part)), np.float32)
        for i, s in enumerate(sets):
            s = s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], "right")]
            out[i, np.searchsorted(part, s)] = 1
        return out

    for start in range(0, len(seen), 8192):
        part = seen[start : start + 8192]
        overlap += matrix(left, part) @ matrix(right, part).T
    union_size = np.array([len(queries[i]) for i in open_for])[:, None] + np.array([len(m) for m in members]) - overlap
    linked[open_for] = 100 * overlap >= PERCENT * union_size
    return linked


def _links(batches):
    """Open groups, alone or in pairs, and give each linked document with the first one of its class there."""
    for batch in batches:
        for row in range(batch.num_rows):
            sides = []
            for column in batch.columns:
                group = column[row].as_py()
                sides.append({m["key"]: np.frombuffer(m["shingles"], np.uint64) for m in group})
            a, b = sides[0], sides[-1]
            linked = similar_pairs(list(a.values()), list(b.values()))
            names, others = list(a), list(b)
            root = {k: k for k in [*names, *others]}

            def find(k: int, root: dict = root) -> int:
                while root[k] != k:
                    root[k] = k = root[root[k]]
                return k

            for i, j in zip(*np.nonzero(linked), strict=True):
                x, y = find(names[i]), find(others[j])
                root[max(x, y)] = min(x, y)
            edges = [(k, find(k)) for k in root if find(k) != k]
            yield pa.RecordBatch.from_pydict({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})


def _grouped(docs: DataFrame, by: str) -> DataFrame:
    """``docs`` (key, n, ...) with a ``group``: those with the same value of ``by``, split where they are many."""
    sizes = docs.groupBy(by).agg(F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_SIZE), F.ceil(F.sum("n") / GROUP_SHINGLES)).alias("parts"))
    return docs.join(sizes, by).withColumn("group", F.xxhash64(by, F.pmod("key", "parts"))).drop("parts")


def _with_enough(shared: DataFrame) -> DataFrame:
    """(key, in_common, n) of the documents that have as many rows in ``shared`` as a link to any other document needs."""
    counted = shared.groupBy("key").agg(F.count(F.lit(1)).alias("in_common"), F.first("n").alias("n"))
    return counted.where((F.col("in_common") + 1) * 100 >= F.col("n") * EXTRA)


def _least_in_common(a: str, b: str) -> Column:
    """How many of the shingles looked at two similar documents from groups ``a`` and ``b`` (low, high: sizes) share at least.

    Similar sets share PERCENT / (100 + PERCENT) of their added sizes. Of these
    shingles, both lists hold all but PERCENT - EXTRA percent of the larger set;
    one less allows for rounding.
    """
    smaller, larger = F.least(f"{a}.low", f"{b}.low"), F.greatest(f"{a}.high", f"{b}.high")
    return (smaller + larger) * (PERCENT / (100 + PERCENT)) - larger * ((PERCENT - EXTRA) / 100) - 1


def _between_classes(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """(shingle, key, n, component, low) of the shingles that different classes share; ``low`` is the first class of each."""
    named = shared.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    spread = named.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(named.join(spread.drop("high"), "shingle"))


def _representative_links(between: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the most typical document of each class and the typical one elsewhere that it shares most shingles with.

    Edited copies of a text are often similar to the text itself, but not to each
    other. The text is the most typical of them: others hold most of its shingles.
    """
    typical = between.groupBy("key").agg((F.count(F.lit(1)) / F.first("n")).alias("share"))
    rated = between.join(typical, "key").select("shingle", "component", F.struct("share", "key", "component").alias("doc"))
    leaders = rated.groupBy("shingle").agg(F.max("doc").alias("leader"))
    counted = rated.join(leaders, "shingle").groupBy("component", "leader").count()
    best = counted.where("component != leader.component").groupBy("component").agg(F.max_by("leader.key", F.struct("count", "leader.key")).alias("low"))
    own = rated.groupBy("component").agg(F.max("doc").alias("doc")).select("component", F.col("doc.key").alias("key"))
    pairs = best.join(own, "component").select(F.col("key").alias("component"), "low").checkpoint()
    wanted = pairs.select(F.col("component").alias("key")).union(pairs.select("low")).distinct()
    one = sets.join(broadcast_if_small(wanted, CANDIDATE_ROWS), "key", "left_semi").select("key", F.array(F.struct("key", "shingles")).alias("members"))
    opened = pairs.join(one.toDF("component", "left"), "component").join(one.toDF("low", "right"), "low").select("left", "right")
    return opened.mapInArrow(_links, "a long, b long").checkpoint()


def _remaining_links(between: DataFrame, sets: DataFrame, common: DataFrame, covered: DataFrame) -> DataFrame:
    """All other links between documents of different classes, by groups that share enough shingles.

    ``common`` lists the common shingles; they are looked at only in the documents (key) of ``covered``.
    """
    marked = between.join(F.broadcast(common), "shingle", "left").join(broadcast_if_small(covered, CANDIDATE_ROWS), "key", "left")
    between = marked.withColumn("dropped", F.col("is_common").isNotNull() & F.col("is_covered").isNull())
    counts = between.groupBy("key", "component").agg(F.count("is_common").alias("common"), F.count_if("dropped").alias("dropped"))
    docs = _with_enough(between).join(counts, "key")
    groups = _grouped(docs, "component").checkpoint()
    sizes = groups.groupBy("group", "component").agg(F.struct(F.min("n").alias("low"), F.max("n").alias("high"), F.max("in_common").alias("most"), F.max("common").alias("common"), F.max("dropped").alias("dropped")).alias("size"))
    matrix = between.where("NOT dropped").select("shingle", "key").join(groups.select("key", "group"), "key").select("shingle", "group").distinct().join(sizes, "group")
    left, right = matrix.toDF("a", "shingle", "left_class", "left"), matrix.toDF("b", "other", "right_class", "right")
    least = _least_in_common("left", "right")
    alike = (F.col("left.high") * 100 >= F.col("right.low") * PERCENT) & (F.col("right.high") * 100 >= F.col("left.low") * PERCENT)
    may_link = alike & (F.least("left.most", "right.most") >= least)
    unseen = F.when(F.col("left.dropped") + F.col("right.dropped") > 0, F.least("left.common", "right.common")).otherwise(0)
    meeting = left.join(right, (F.col("shingle") == F.col("other")) & (F.col("left_class") < F.col("right_class")) & may_link)
    meeting = meeting.groupBy("a", "b").agg(F.count(F.lit(1)).alias("in_common"), F.first(least - unseen).alias("least")).where("in_common >= least").select("a", "b").checkpoint()
    used = groups.join(meeting.select(F.explode(F.array("a", "b")).alias("group")).distinct(), "group", "left_semi").select("key", "group")
    members = sets.join(broadcast_if_small(used, CANDIDATE_ROWS), "key").groupBy("group").agg(F.collect_list(F.struct("key", "shingles")).alias("members")).checkpoint()
    opened = meeting.join(members.toDF("a", "left"), "a").join(members.toDF("b", "right"), "b").select("left", "right")
    return opened.mapInArrow(_links, "a long, b long")


def _signed_and_linked(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Signatures of all rows of ``docs`` with their keys, and (node, component) of the keys that have links."""
    text_key: Column = F.xxhash64("text")
    common = common_shingles(docs)
    signatures = docs.select("doc_id", text_key.alias("text_key"), _signature(common)(F.col("text")).alias("s")).select("doc_id", "text_key", "s.*")
    signed = stored(signatures)
    postings = signed.select(F.explode("first").alias("shingle"), "key", "n").repartition("shingle").sortWithinPartitions("shingle", "key")
    shared = stored(postings.mapInArrow(_shared, "shingle long, key long, n long"))
    shared = stored(shared.join(_with_enough(shared).select("key"), "key").select("shingle", "key", "n"))
    groups = _grouped(shared.groupBy("key").agg(F.min("shingle").alias("first"), F.first("n").alias("n")), "first").select("key", "group")

    # One row holds the text of each candidate; a repeated row gives the same set twice, which collect_set drops.
    row = F.struct("doc_id", "text_key")
    wanted = signed.join(groups, "key").groupBy("key", "group").agg(F.min(row).alias("row")).checkpoint()
    texts = docs.select("text", F.struct("doc_id", text_key.alias("text_key")).alias("row")).join(broadcast_if_small(wanted, CANDIDATE_ROWS), "row")
    hashed = texts.select("group", "key", per_text(lambda batch: pa.array([shingle_set(t).tobytes() for t in batch], pa.binary()), "binary")(F.col("text")).alias("shingles"))
    members = hashed.groupBy("group").agg(F.collect_set(F.struct("key", "shingles")).alias("members")).select("members").checkpoint()
    sets = members.select(F.inline("members"))

    edges = members.where("size(members) > 1").mapInArrow(_links, "a long, b long").checkpoint()
    edges = edges.union(_representative_links(_between_classes(shared, connected_components(edges)), sets))
    listed = docs.sparkSession.createDataFrame(pa.table({"shingle": common.view(np.int64), "is_common": np.ones(len(common), bool)}))
    covered = signed.where("covered").select("key", F.lit(True).alias("is_covered")).distinct()
    edges = edges.union(_remaining_links(_between_classes(shared, connected_components(edges)), sets, listed, covered))
    return signed, connected_components(edges)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links can reach. A text without
    words, or null, has no shingles and stands alone; so does a row without
    doc_id unless it links to others. Repeated rows are copies like any other.
    An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    with lean_jobs(docs.sparkSession):
        signed, components = _signed_and_linked(docs)
    classes = signed.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("low")).join(components.withColumnRenamed("node", "key"), "key", "left")
    classes = classes.select("key", "low", F.coalesce("component", "key").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = classes.join(lowest, "component").select("key", "component_id")
    return signed.select("doc_id", "key", "n").join(named, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, so that a corpus can keep one text of each."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
