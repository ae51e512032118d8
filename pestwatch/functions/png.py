"""Small PNG reader for photo bytes inside Spark tasks (zlib and NumPy only).

It accepts PNGs of every colour type and bit depth, interlaced or not, checks
every chunk's CRC, and returns RGB pixels; a truncated or corrupt file
raises ``ValueError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths that each colour type allows.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column, first row, column step and row step of the seven passes of an interlaced image.
PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise ValueError("truncated chunk header")
        length, kind = struct.unpack(">I4s", data[pos : pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise ValueError("truncated chunk")
        body = data[pos + 8 : end]
        (crc,) = struct.unpack(">I", data[end : end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    pa, pb, pc = np.abs(b - c), np.abs(a - c), np.abs(a + b - 2 * c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _unfilter(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Bytes of an image (rows, pixels, bytes of a pixel) from its filtered ``lines`` and the filter of each row.

    Filters that need only the left or only the upper neighbour are running
    sums. The others need both, so pixels are worked out one diagonal at a
    time: all of a diagonal's neighbours lie on the two before it.
    """
    if kinds.max() > 4:
        raise ValueError("unknown filter type")
    height, width, size = lines.shape
    if kinds.max() <= 2:
        out = lines.copy()
        out[kinds == 1] = np.cumsum(lines[kinds == 1], axis=1, dtype=np.uint8)
        for y in np.flatnonzero(kinds[1:] == 2) + 1:
            out[y] += out[y - 1]
        return out
    rows, columns = np.arange(height)[:, None], np.arange(width)
    # Two empty diagonals and one empty row stand for the neighbours outside the image.
    diagonals = np.zeros((height + width + 1, height + 1, size), np.int16)
    diagonals[rows + columns + 2, rows + 1] = lines
    filters = kinds[:, None].astype(np.intp)
    for t in range(height + width - 1):
        low, high = max(0, t - width + 1), min(height, t + 1)
        left, up, corner = diagonals[t + 1, low + 1 : high + 1], diagonals[t + 1, low:high], diagonals[t, low:high]
        guess = np.choose(filters[low:high], [np.zeros_like(left), left, up, (left + up) >> 1, _paeth(left, up, corner)])
        here = diagonals[t + 2, low + 1 : high + 1]
        np.bitwise_and(here + guess, 0xFF, out=here)
    return diagonals[rows + columns + 2, rows + 1].astype(np.uint8)


def _samples(raw: np.ndarray, width: int, height: int, depth: int, channels: int) -> np.ndarray:
    """Sample values (height, width, channels) of one filtered image."""
    size = max(1, depth * channels // 8)
    lines = raw.reshape(height, -1)
    rows = _unfilter(lines[:, 0], lines[:, 1:].reshape(height, -1, size)).reshape(height, -1)
    if depth == 16:
        return rows.view(">u2").reshape(height, width, channels)
    if depth < 8:
        bits = np.unpackbits(rows, axis=1).reshape(height, -1, depth)[:, : width * channels]
        rows = bits @ (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return rows.reshape(height, width, channels)


def decode_png(data: bytes) -> np.ndarray:
    """Pixels of a PNG as a ``(height, width, 3)`` uint8 RGB array.

    Grey becomes (g, g, g), palettes are looked up, alpha is dropped and
    16-bit samples are scaled to 8 bits.
    """
    if data is None or not data.startswith(SIGNATURE):
        raise ValueError("not a PNG")
    header, palette, idat, ended = None, None, [], False
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended or not idat:
        raise ValueError("incomplete PNG")
    width, height, depth, color, _, _, interlace = header
    if depth not in DEPTHS.get(color, ()) or interlace > 1 or width == 0 or height == 0:
        raise ValueError("unsupported PNG layout")
    channels = CHANNELS[color]
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise ValueError("bad image data") from exc

    # An image is one pass over all pixels, or seven passes that are small images of their own.
    parts = []
    for x, y, dx, dy in PASSES if interlace else ((0, 0, 1, 1),):
        columns, rows = -(-(width - x) // dx), -(-(height - y) // dy)
        if columns > 0 and rows > 0:
            parts.append((slice(y, None, dy), slice(x, None, dx), columns, rows, rows * (1 + (columns * depth * channels + 7) // 8)))
    if raw.size != sum(part[-1] for part in parts):
        raise ValueError("wrong image data size")
    pix, start = np.empty((height, width, channels), np.uint16 if depth == 16 else np.uint8), 0
    for down, across, columns, rows, length in parts:
        pix[down, across] = _samples(raw[start : start + length], columns, rows, depth, channels)
        start += length

    if color == 3:
        if palette is None:
            raise ValueError("palette missing")
        if pix.max() >= len(palette):
            raise ValueError("palette index out of range")
        return palette[pix[..., 0]]
    if depth == 16:
        pix = (pix / 257.0).round().astype(np.uint8)
    elif depth < 8:
        pix = pix * np.uint8(255 // ((1 << depth) - 1))
    return np.repeat(pix[..., :1], 3, axis=2) if channels < 3 else pix[..., :3]
