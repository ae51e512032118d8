"""Model input: the separable resize against a direct per-pixel resampling, and the distributed job against local work."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from pestwatch import config
from pestwatch.operators import photos
from pestwatch.plans import photo_scoring


def direct_tensor(pix: np.ndarray) -> np.ndarray:
    """Bilinear resize of the shorter side to 255 with half-pixel centres and clamped edges, centre crop 224, standardise."""
    h, w = pix.shape[:2]
    new_h, new_w = (255, int(255 * w / h)) if h <= w else (int(255 * h / w), 255)
    top, left = int(round((new_h - 224) / 2.0)), int(round((new_w - 224) / 2.0))
    sy = np.clip((np.arange(top, top + 224) + 0.5) * h / new_h - 0.5, 0, h - 1)
    sx = np.clip((np.arange(left, left + 224) + 0.5) * w / new_w - 0.5, 0, w - 1)
    y0, x0 = np.floor(sy).astype(int), np.floor(sx).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (sy - y0)[:, None, None], (sx - x0)[None, :, None]
    p = pix.astype(np.float64)
    out = (
        (1 - fy) * (1 - fx) * p[y0][:, x0] + (1 - fy) * fx * p[y0][:, x1]
        + fy * (1 - fx) * p[y1][:, x0] + fy * fx * p[y1][:, x1]
    )
    out = out.transpose(2, 0, 1) / 255.0
    mean = np.array(config.IMAGE_MEAN)[:, None, None]
    std = np.array(config.IMAGE_STD)[:, None, None]
    return (out - mean) / std


@pytest.mark.parametrize("shape", [(7, 13), (300, 200), (224, 500), (255, 255), (1, 1), (600, 3)])
def test_separable_resize_equals_direct_resampling(shape):
    rng = np.random.default_rng(sum(shape))
    pix = rng.integers(0, 256, size=(*shape, 3), dtype=np.uint8)
    got = photos.to_tensor(pix)
    assert got.shape == (3, 224, 224) and got.dtype == np.float32
    np.testing.assert_allclose(got, direct_tensor(pix), atol=1e-4)


def test_tensor_job_equals_local_work(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    files = pq.read_table(os.path.join(base, "photo_files.parquet"), columns=["url", "content"]).to_pylist()
    expected = {}
    for f in files:
        pix, error = photos.decode(f["content"])
        if pix is None:
            expected[f["url"]] = error
        else:
            t = direct_tensor(pix)
            expected[f["url"]] = (tuple(t.mean(axis=(1, 2))), tuple(t.std(axis=(1, 2))))
    got = photo_scoring.photo_tensors(spark, base).collect()
    assert sorted(r["url"] for r in got) == sorted(expected)
    assert any(r["error"] is None for r in got)
    for r in got:
        want = expected[r["url"]]
        if r["error"] is not None:
            assert r["error"] == want and r["channels"] is None
            continue
        assert (r["channels"], r["height"], r["width"]) == (3, 224, 224)
        np.testing.assert_allclose([r["mean_r"], r["mean_g"], r["mean_b"]], want[0], atol=1e-3)
        np.testing.assert_allclose([r["std_r"], r["std_g"], r["std_b"]], want[1], atol=1e-3)
