"""Merkle manifests against a direct recursion over all rows, on rows made up for the test."""

import hashlib
import itertools

import pytest

from pestwatch.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of nodes, and for each the siblings on its way up with the side they are on."""
    paths = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k in range(len(run)):
                for leaf in members[i + k]:
                    paths[leaf].append((run[1 - k] if len(run) == 2 else "", k))
            above.append(h(*run))
            merged.append([x for m in members[i : i + 2] for x in m])
        nodes, members = above, merged
    return nodes[0], paths


def fold(node, path):
    for other, on_right in path:
        node = h(other, node) if on_right else h(node, other)
    return node


@pytest.mark.parametrize("block_levels", [1, 2, 9])
def test_equals_a_direct_recursion(spark, block_levels):
    sizes = {None: 1, "": 2, "de": 13, "en": 33, "zz": 3, "é": 5}
    rows = [(g, i, h(str(g), str(i)), h("other") if i % 7 == 2 else h(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "group string, id long, digest string, presented string").repartition(3)
    groups = [list(g) for _, g in itertools.groupby(sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])), key=lambda r: r[0])]
    trees = [climb([r[2] for r in g]) for g in groups]
    root, above = climb([t[0] for t in trees])
    expected = set()
    for group, (subroot, paths), top in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            way = path + top
            expected.add((*row[:3], subroot, root, "".join(s for s, _ in way), fold(row[3], way)))
    found = merkle.manifest(leaves, block_levels).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected
    assert all((r.presented_root == r.root) == (r.id % 7 != 2) for r in found)


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("", "abc"), ("-", "abc")], "x string, y string")
    digests = [r[0] for r in rows.select(merkle.row_digest(rows.x, rows.y)).collect()]
    assert digests[0] == h("1:a2:bc") and digests[2] == h("-3:abc") and len(set(digests)) == 5


def test_no_leaves_one_leaf_and_repeated_ones(spark):
    leaves = spark.createDataFrame([("g", 1, h("x"), h("x"))], "group string, id long, digest string, presented string")
    assert merkle.manifest(leaves.limit(0)).count() == 0
    assert [(r.subroot, r.root, r.proof) for r in merkle.manifest(leaves).collect()] == [(h("x"), h("x"), "")]
    assert {r.root for r in merkle.manifest(leaves.union(leaves)).collect()} == {h(h("x"), h("x"))}
