"""PNG decoding, model input and scoring on generated images."""

import struct
import time
import zlib

import numpy as np
import pytest

from pestwatch.functions.png import decode_png
from pestwatch.operators import photos


def png(pixels: np.ndarray, color: int, filters=(0,)) -> bytes:
    """Encode pixels (uint8, H x W x C) as a PNG with the given per-row filter types."""
    h, w = pixels.shape[:2]
    flat = pixels.reshape(h, -1).astype(np.int32)
    bpp = pixels.shape[2] if pixels.ndim == 3 else 1
    raw = bytearray()
    prior = np.zeros(flat.shape[1], dtype=np.int32)
    for y in range(h):
        kind = filters[y % len(filters)]
        line = flat[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int32), prior[:-bpp]])
        if kind == 0:
            out = line
        elif kind == 1:
            out = line - left
        elif kind == 2:
            out = line - prior
        elif kind == 3:
            out = line - ((left + prior) >> 1)
        else:
            p = left + prior - upleft
            pa, pb, pc = abs(p - left), abs(p - prior), abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, upleft))
            out = line - pred
        raw.append(kind)
        raw.extend((out & 0xFF).astype(np.uint8).tobytes())
        prior = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("kinds", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_decode_rgb_all_filters(kinds):
    rnd = np.random.default_rng(5)
    pix = rnd.integers(0, 256, size=(9, 7, 3), dtype=np.uint8)
    assert np.array_equal(decode_png(png(pix, 2, kinds)), pix)


def test_large_photo_decodes_quickly():
    pix = np.random.default_rng(6).integers(0, 256, size=(768, 1024, 3), dtype=np.uint8)
    data = png(pix, 2, (4, 3, 1, 2))
    start = time.process_time()
    assert np.array_equal(decode_png(data), pix)
    assert time.process_time() - start < 2


def interlaced(pixels: np.ndarray, depth: int, color: int) -> bytes:
    """Encode grey or RGB samples (H x W x C) as an interlaced PNG without row filters."""
    h, w = pixels.shape[:2]
    origin = np.array([[0, 5, 3, 5, 1, 5, 3, 5], [6] * 8, [4, 5] * 4, [6] * 8, [2, 5, 3, 5] * 2, [6] * 8, [4, 5] * 4, [6] * 8])
    number = np.tile(origin, (h // 8 + 1, w // 8 + 1))[:h, :w]  # the pass of each pixel, as the format draws it
    raw = b""
    for i in range(7):
        for y in range(h):
            row = pixels[y][number[y] == i].reshape(-1)
            if len(row):
                bits = (row[:, None] >> np.arange(depth - 1, -1, -1)) & 1
                raw += b"\0" + np.packbits(bits.astype(np.uint8).reshape(-1)).tobytes()

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, depth, color, 0, 0, 1)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (8, 8), (13, 21)])
def test_interlaced(shape):
    rnd = np.random.default_rng(7)
    rgb = rnd.integers(0, 256, size=(*shape, 3), dtype=np.uint8)
    assert np.array_equal(decode_png(interlaced(rgb, 8, 2)), rgb)
    grey = rnd.integers(0, 4, size=(*shape, 1), dtype=np.uint8)
    assert np.array_equal(decode_png(interlaced(grey, 2, 0)), np.repeat(grey * 85, 3, axis=2))


def test_decode_grey_and_rgba():
    grey = np.arange(12, dtype=np.uint8).reshape(3, 4, 1) * 20
    out = decode_png(png(grey, 0, (4,)))
    assert np.array_equal(out, np.repeat(grey, 3, axis=2))
    rgba = np.dstack([np.full((2, 2), v, np.uint8) for v in (10, 20, 30, 40)])
    assert np.array_equal(decode_png(png(rgba, 6, (1,))), rgba[..., :3])


def test_truncated_and_corrupt_are_refused():
    good = png(np.zeros((4, 4, 3), np.uint8), 2)
    for bad in (good[:-5], good[:30], good[:20] + b"x" + good[21:], b"not a png"):
        with pytest.raises(ValueError):
            decode_png(bad)


def test_tensor_shape_and_flat_colour():
    pix = np.dstack([np.full((30, 50), v, np.uint8) for v in (255, 128, 0)])
    t = photos.to_tensor(pix)
    assert t.shape == (3, 224, 224)
    want = [(255 / 255 - 0.485) / 0.229, (128 / 255 - 0.456) / 0.224, (0 - 0.406) / 0.225]
    assert np.allclose(t.mean(axis=(1, 2)), want, atol=1e-5)
    assert np.allclose(t.std(axis=(1, 2)), 0, atol=1e-5)


def test_decode_and_score_on_executors(spark):
    files = [
        ("u1", 200, png(np.full((5, 6, 3), 200, np.uint8), 2)),
        ("u2", 200, png(np.full((5, 6, 3), 10, np.uint8), 2)[:-8]),  # made-up truncated download
        ("u3", 404, None),
    ]
    df = spark.createDataFrame(files, "url string, http_status int, content binary")
    decoded = {r["url"]: r for r in photos.decode_photos(df).collect()}
    assert (decoded["u1"]["width"], decoded["u1"]["height"], decoded["u1"]["mean_r"]) == (6, 5, 200.0)
    assert decoded["u2"]["error"] == "undecodable" and decoded["u3"]["error"] == "missing"
    scored = {r["url"]: r for r in photos.score_photos(df).collect()}
    assert set(scored) == {"u1", "u2"}
    assert len(scored["u1"]["logits"]) == 2 and scored["u2"]["logits"] == []


def test_own_decoder_and_small_batches(spark):
    def flat(content: bytes) -> np.ndarray:
        if not content:
            raise OSError("empty file")
        return np.full((4, 4, 3), content[0], np.uint8)

    def largest_batch():
        return lambda batch: np.array([[len(batch), 0]] * len(batch), np.float32)

    df = spark.createDataFrame([(f"u{i}", 200, bytearray([i]) if i else bytearray()) for i in range(12)], "url string, http_status int, content binary").coalesce(1)
    decoded = {r["url"]: (r["mean_r"], r["error"]) for r in photos.decode_photos(df, flat).collect()}
    assert decoded["u7"] == (7.0, None) and decoded["u0"] == (None, "undecodable")
    scored = {r["url"]: r["logits"] for r in photos.score_photos(df, largest_batch, "largest-batch", 3, flat).collect()}
    assert len(scored) == 12 and scored["u0"] == [] and max(v[0] for v in scored.values() if v) <= 3
