"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

The tree is persistent: presenting another digest for a leaf makes a new version
that copies only the leaf's ancestors and shares every other node. Trees are cut
into aligned blocks of leaves. A task builds one block and makes its versions
there; the blocks' top nodes are the leaves of the next, far smaller tree, and
every version goes on from its block's top through the path found there.

A node is the SHA-256, as lowercase hex text, of its one or two children joined.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestwatch.llm.text import read_table, stored
from pestwatch.session import ship_package

BLOCK_LEVELS = 9  # levels that one task builds at once: blocks of 512 leaves
ROW_BITS = 33  # of a monotonically increasing id, the bits that count rows within a partition


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def build(leaves: list[str], levels: int) -> list[list[str]]:
    """The nodes above ``leaves``, level by level; a node without a neighbour is hashed alone."""
    tree = [leaves]
    for _ in range(levels):
        below = tree[-1]
        tree.append([parent(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return tree


def siblings(tree: list[list[str]], leaf: int) -> list[str]:
    """The neighbour of each node on the way up from a leaf; empty where it has none."""
    places = [(leaf >> level) ^ 1 for level in range(len(tree) - 1)]
    return [level[i] if i < len(level) else "" for level, i in zip(tree, places, strict=False)]


def version(leaf: int, digest: str, path: list[str]) -> list[str]:
    """The nodes that a version with another digest at ``leaf`` copies, bottom up; it shares all others."""
    copied = [digest]
    for level, other in enumerate(path):
        copied.append(parent(other, copied[-1]) if leaf >> level & 1 else parent(copied[-1], other))
    return copied


def _build_block(block: pa.Table, levels: int) -> pa.Table:
    """Adds to the leaves of one block of 2 ** ``levels`` their paths, the block's top node and the top of each leaf's version."""
    block = block.sort_by("position")
    levels = min(levels, (block["size"][0].as_py() - 1).bit_length())
    tree = build(block["digest"].to_pylist(), levels)
    paths = [siblings(tree, i) for i in range(len(block))]
    tops = [version(i, digest, path)[-1] for i, (digest, path) in enumerate(zip(block["presented"].to_pylist(), paths, strict=True))]
    block = block.append_column("path", pa.array(paths, pa.list_(pa.string())))
    block = block.append_column("top", pa.array([tree[-1][0]] * len(block), pa.string()))
    return block.append_column("version", pa.array(tops, pa.string()))


def _go_on(node: Column, path: Column, position: Column) -> Column:
    """The version top reached from ``node`` at ``position`` along ``path``."""
    steps = F.transform(path, lambda other, level: F.struct(other.alias("other"), level.alias("level")))
    is_right = lambda step: F.call_function("shiftright", position, step["level"]).bitwiseAND(F.lit(1)) == 1
    join = lambda node, step: F.when(is_right(step), F.concat(step["other"], node)).otherwise(F.concat(node, step["other"]))
    return F.aggregate(steps, node, lambda node, step: F.sha2(join(node, step), 256))


def _grow(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """Adds path, top (the root of the node's tree) and version (that root with ``presented`` at the node) to all nodes.

    ``nodes`` has tree, position (from 0), size (of its tree), digest and presented; other columns stay. ``largest`` is
    the greatest size; a task builds ``levels`` levels at once.
    """
    block = F.shiftright("position", levels)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    built = nodes.groupBy("tree", block.alias("block")).applyInArrow(lambda part: _build_block(part, levels), f"{schema}, path array<string>, top string, version string")
    if largest <= 1 << levels:
        return built
    built = stored(built)
    size = F.shiftright(F.col("size") + (1 << levels) - 1, levels)
    tops = built.where(F.col("position") % (1 << levels) == 0).select(
        "tree", block.alias("position"), size.alias("size"), F.col("top").alias("digest"), F.col("top").alias("presented")
    )
    above = _grow(tops, -(-largest >> levels), levels)
    above = above.select(F.col("tree").alias("tree_above"), F.col("position").alias("above"), F.col("path").alias("path_above"), F.col("top").alias("root"))
    met = built.join(above, (F.col("tree") == F.col("tree_above")) & (block == F.col("above")))
    return met.select(
        *nodes.columns, F.concat("path", "path_above").alias("path"), F.col("root").alias("top"), _go_on(F.col("version"), F.col("path_above"), F.col("above")).alias("version")
    )


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their position in their tree, by ``order``, and the tree's size; a tree may span any number of tasks."""
    row = F.monotonically_increasing_id()
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumns({"part": F.shiftright(row, ROW_BITS), "row": row.bitwiseAND(F.lit((1 << ROW_BITS) - 1))}))
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _largest(numbered: DataFrame) -> int:
    return numbered.agg(F.max("size")).first()[0] or 0


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Root, proof and version root of every leaf of a dataset.

    ``leaves`` has group, id, digest and presented (the digest to check in the leaf's place). Each group has a tree over
    its leaves by ascending id; the groups' roots, by ascending group, are the leaves of the tree above. Nulls come
    first; equal ids are ordered by their digests. Returns group, id, digest, subroot, root, proof (all siblings of the
    way up, joined) and presented_root, which equals root exactly if the presented digest is the leaf's own. No leaves
    give no rows.
    """
    ship_package(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))  # a null group sorts first and joins
    numbered = _numbered(leaves.select(tree.alias("tree"), "group", "id", "digest", "presented"), "id", "digest")
    grown = stored(_grow(numbered, _largest(numbered), block_levels))
    subroots = grown.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("below"), F.col("top").alias("digest"), F.col("top").alias("presented"))
    subroots = _numbered(subroots, "below")
    above = _grow(subroots, _largest(subroots), block_levels).select(F.col("below").alias("tree"), F.col("position").alias("above"), F.col("path").alias("path_above"), F.col("top").alias("root"))
    return grown.join(above, "tree").select(
        "group", "id", "digest", F.col("top").alias("subroot"), "root",
        F.concat(F.array_join("path", ""), F.array_join("path_above", "")).alias("proof"),
        _go_on(F.col("version"), F.col("path_above"), F.col("above")).alias("presented_root"),
    )


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents by language, checked against a copy in which some rows have a wrong n_chars."""
    docs = read_table(spark, folder, "documents")
    row = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("id"), row(F.col("n_chars")).alias("digest"),
        row(F.col("n_chars") + F.when(tampered, 1).otherwise(0)).alias("presented"),
    )
    return manifest(leaves).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
        F.col("presented_root").alias("folded_root"), (F.col("presented_root") == F.col("root")).alias("verified"),
    )
