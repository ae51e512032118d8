"""Photo decoding, model input and batch scoring on executors.

These are the only steps that run Python on the data. They use
``mapInPandas`` so that rows cross to Python in Arrow batches, and the
tensor of a photo lives only inside the task that made it: decoding,
preprocessing and scoring are fused, and tensors are never shuffled.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.functions.png import decode_png
from pestwatch.session import ship_package

MISSING = "missing"
UNDECODABLE = "undecodable"

DECODED_SCHEMA = "url string, width int, height int, mean_r double, mean_g double, mean_b double, error string"
TENSOR_SUMMARY_SCHEMA = (
    "url string, channels int, height int, width int, mean_r double, mean_g double, mean_b double, "
    "std_r double, std_g double, std_b double, error string"
)
SCORE_SCHEMA = "url string, logits array<float>, model_version string, error string"


# Turns the bytes of a photo file into RGB pixels (height, width, 3); raises ValueError or OSError for a broken file.
Decoder = Callable[[bytes], np.ndarray]


def decode(content, decoder: Decoder = decode_png) -> tuple[np.ndarray | None, str | None]:
    if content is None:
        return None, MISSING
    try:
        return decoder(bytes(content)), None
    except (ValueError, IndexError, OSError, struct.error):
        return None, UNDECODABLE


def decode_batches(batches: Iterator[pd.DataFrame], decoder: Decoder = decode_png) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for url, content in zip(pdf["url"], pdf["content"]):
            pix, error = decode(content, decoder)
            if pix is None:
                out.append((url, None, None, None, None, None, error))
            else:
                means = pix.reshape(-1, 3).mean(axis=0)
                out.append((url, pix.shape[1], pix.shape[0], float(means[0]), float(means[1]), float(means[2]), None))
        yield pd.DataFrame(out, columns=["url", "width", "height", "mean_r", "mean_g", "mean_b", "error"]).astype(
            {"width": "Int32", "height": "Int32"}
        )


def decode_photos(files: DataFrame, decoder: Decoder = decode_png) -> DataFrame:
    """Size and mean colour of each stored photo; 'missing' without content, 'undecodable' for a broken file."""
    ship_package(files.sparkSession)
    return spread(files.select("url", "content")).mapInPandas(functools.partial(decode_batches, decoder=decoder), DECODED_SCHEMA)


@functools.lru_cache(maxsize=1024)
def interpolation_matrix(n_in: int, n_out: int, start: int, count: int) -> np.ndarray:
    """Rows ``start .. start+count`` of the bilinear resampling matrix from ``n_in`` to ``n_out`` samples.

    Pixel centres are aligned (half-pixel offsets) and edges are clamped.
    Photos repeat a few sizes, so matrices are kept per size in each worker
    (read-only).
    """
    pos = np.clip((np.arange(start, start + count) + 0.5) * n_in / n_out - 0.5, 0, n_in - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, n_in - 1)
    frac = (pos - lo).astype(np.float32)
    m = np.zeros((count, n_in), dtype=np.float32)
    rows = np.arange(count)
    # Each statement touches one cell per row; where an edge clamps hi onto lo the second adds to the first.
    m[rows, lo] += 1 - frac
    m[rows, hi] += frac
    m.flags.writeable = False
    return m


def to_tensor(
    pix: np.ndarray,
    resize: int = config.IMAGE_RESIZE,
    crop: int = config.IMAGE_CROP,
    mean=config.IMAGE_MEAN,
    std=config.IMAGE_STD,
) -> np.ndarray:
    """Model input of one RGB image: shorter side to ``resize``, centre crop, 0..1, standardised, channel-first.

    Resizing is separable, and only the rows and columns inside the crop are
    computed: two small matrix products per image.
    """
    h, w = pix.shape[:2]
    if h <= w:
        new_h, new_w = resize, int(resize * w / h)
    else:
        new_h, new_w = int(resize * h / w), resize
    top = int(round((new_h - crop) / 2.0))
    left = int(round((new_w - crop) / 2.0))
    my = interpolation_matrix(h, new_h, top, crop)
    mx = interpolation_matrix(w, new_w, left, crop)
    img = pix.astype(np.float32)
    sd = np.asarray(std, dtype=np.float32)
    out = np.empty((3, crop, crop), dtype=np.float32)
    for c in range(3):
        out[c] = my @ img[:, :, c] @ mx.T
    # (v / 255 - mean) / std as one multiply and one subtract per channel.
    out *= (1.0 / (255.0 * sd))[:, None, None]
    out -= (np.asarray(mean, dtype=np.float32) / sd)[:, None, None]
    return out


def spread(files: DataFrame) -> DataFrame:
    """Spread photo rows over at least as many tasks as the cluster has cores.

    Decoding and scoring cost far more than moving the bytes, and a photo
    table can arrive as a few large files.
    """
    target = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < target:
        return files.repartition(target)
    return files


def tensor_batches(batches: Iterator[pd.DataFrame], decoder: Decoder = decode_png) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for url, content in zip(pdf["url"], pdf["content"]):
            pix, error = decode(content, decoder)
            if pix is None:
                out.append((url, None, None, None, None, None, None, None, None, None, error))
                continue
            t = to_tensor(pix)
            m, s = t.mean(axis=(1, 2)), t.std(axis=(1, 2))
            out.append((url, t.shape[0], t.shape[1], t.shape[2], *map(float, m), *map(float, s), None))
        cols = ["url", "channels", "height", "width", "mean_r", "mean_g", "mean_b", "std_r", "std_g", "std_b", "error"]
        yield pd.DataFrame(out, columns=cols).astype({"channels": "Int32", "height": "Int32", "width": "Int32"})


def photo_tensor_summaries(files: DataFrame, decoder: Decoder = decode_png) -> DataFrame:
    """Shape and per-channel statistics of every photo's model input (tensors stay in the task)."""
    ship_package(files.sparkSession)
    return spread(files.select("url", "content")).mapInPandas(functools.partial(tensor_batches, decoder=decoder), TENSOR_SUMMARY_SCHEMA)


# Loaded models, one per version and Python worker process.
_MODELS: dict = {}


def channel_mean_model() -> Callable[[np.ndarray], np.ndarray]:
    """A small fixed two-class model: a linear layer over the channel means of the input.

    It stands in where no trained weights are available; a real deployment
    passes a loader of its own model with the same calling convention.
    """
    weights = np.array([[0.9, -0.4, -0.6], [-0.5, 0.7, 0.3]], dtype=np.float32)
    bias = np.array([0.05, -0.05], dtype=np.float32)

    def predict(batch: np.ndarray) -> np.ndarray:
        return batch.mean(axis=(2, 3)) @ weights.T + bias

    return predict


def score_batches(loader: Callable[[], Callable[[np.ndarray], np.ndarray]], version: str, batch_size: int, decoder: Decoder = decode_png):
    """Score ``batch_size`` photos at a time, so that a task never holds the tensors of more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if version not in _MODELS:
            _MODELS[version] = loader()
        model = _MODELS[version]
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                part = pdf.iloc[start : start + batch_size]
                tensors, errors = [], []
                for content in part["content"]:
                    pix, error = decode(content, decoder)
                    errors.append(error)
                    if pix is not None:
                        tensors.append(to_tensor(pix))
                scored = iter(np.asarray(model(np.stack(tensors)), dtype=np.float32).tolist() if tensors else [])
                logits = [next(scored) if error is None else [] for error in errors]
                yield pd.DataFrame({"url": part["url"].to_list(), "logits": logits, "model_version": version, "error": errors})

    return run


def score_photos(
    files: DataFrame,
    loader: Callable[[], Callable[[np.ndarray], np.ndarray]] = channel_mean_model,
    version: str = "channel-mean-v1",
    batch_size: int = 32,
    decoder: Decoder = decode_png,
) -> DataFrame:
    """Two logits per downloadable photo from the caller's model; [] and an error for a broken file.

    ``loader`` returns a function from a float32 batch (N, 3, 224, 224) to
    logits (N, 2); it is called once per Python worker and ``version``, so
    another model needs another version. ``decoder`` reads other photo
    formats than PNG.
    """
    ship_package(files.sparkSession)
    ok = spread(files.filter((F.col("http_status") == 200) & F.col("content").isNotNull()).select("url", "content"))
    return ok.mapInPandas(score_batches(loader, version, batch_size, decoder), SCORE_SCHEMA)
