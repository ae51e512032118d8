import numpy as np

from pestwatch.llm.token_files import token_counts


def test_documents_across_blocks_and_files(spark, tmp_path):
    rng = np.random.default_rng(0)
    expected = []
    for name in ("a", "b", "c"):
        sizes = [0, 3, 0, 70, *rng.integers(0, 30, 20).tolist()]
        tokens = np.concatenate([np.append(rng.integers(1, 9, n), 0) for n in sizes])
        tokens[-1:].fill(5 if name == "c" else 0)  # the last document of one file has no separator
        tokens.astype("<u2").tofile(tmp_path / f"{name}.bin")
        sizes[-1] += name == "c"
        expected += [(name, i, n) for i, n in enumerate(sizes)]
    (tmp_path / "empty.bin").touch()
    rows = token_counts(spark, str(tmp_path), 0, block_tokens=16).collect()
    assert sorted((r.path[-5], r.document, r.n_tokens) for r in rows) == expected
