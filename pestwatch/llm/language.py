"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained by follow-the-regularised-leader with an elastic-net
penalty, which leaves most of them at zero; a temperature fitted on rows kept
out of training then calibrates the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import per_text, read_table
from pestwatch.session import ship_package

BUCKETS = 1 << 15  # hashed n-grams of one to three characters
SAMPLE = 1_500  # training texts per language: the size of the sample that the classifier is fitted on
UNDETERMINED = "und"
_PORTION = 1 << 20  # characters hashed at a time, so a very long text needs little memory


def ngram_counts(text: str) -> np.ndarray:
    """Counts per bucket of the character 1- to 3-grams of a whole text, case ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(codes), _PORTION):
        part, own = codes[start : start + _PORTION + 2], min(_PORTION, len(codes) - start)
        hashed = np.zeros(len(part), np.uint64)
        for n in range(3):
            usable = len(part) - n
            if usable <= 0:
                break
            hashed = (hashed[:usable] * np.uint64(0x9E3779B97F4A7C15)) + part[n:] + np.uint64(n + 1)
            mixed = (hashed[:own] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(49)
            counts += np.bincount(mixed.astype(np.int64), minlength=BUCKETS)
    return counts


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their weights, dampened by a logarithm and scaled to length one."""
    used = np.flatnonzero(counts)
    values = (1 + np.log(counts[used])) * idf[used]
    return used, values / max(1e-12, np.sqrt((values**2).sum()))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (buckets by languages), biases and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, used: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights[used] + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        """Most likely language and its calibrated probability; UNDETERMINED with 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = softmax(self.logits(*tf_idf(ngram_counts(text), self.idf)) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit on (buckets, values, language index) rows with FTRL-proximal updates; one row in five only sets the temperature."""
    k, rng = len(languages), np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, fit = order[::5] if len(rows) >= 50 else order, order[np.arange(len(rows)) % 5 != 0] if len(rows) >= 50 else order
    z, n = np.zeros((BUCKETS + 1, k)), np.zeros((BUCKETS + 1, k))  # the last row is the bias

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for i in rng.permutation(fit):
            used, values, label = rows[i]
            at, x = np.append(used, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None))
    model = LanguageModel(languages, idf, w[:-1].astype(np.float32), w[-1])
    scores = [(model.logits(rows[i][0], rows[i][1]), rows[i][2]) for i in held]
    loss = lambda t: sum(-np.log(max(1e-300, softmax(s / t)[y])) for s, y in scores)
    model.temperature = float(min(np.geomspace(0.05, 5, 40), key=loss))
    return model


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of those that hold each n-gram bucket, over all rows; BUCKETS numbers reach the driver."""

    def count(batches):
        n, found = 0, np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                n += 1
                found += ngram_counts(text) > 0
        yield pa.RecordBatch.from_pydict({"bucket": np.append(np.flatnonzero(found), -1), "n": np.append(found[found > 0], n)})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    found, n = np.zeros(BUCKETS, np.int64), 0
    for row in rows:
        if row.bucket < 0:
            n = row.n
        else:
            found[row.bucket] = row.n
    return n, found


def train_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    Document frequencies cover every row. The weights are fitted on about
    ``sample`` texts per language, drawn by a hash of doc_id, so that a fit
    takes seconds however large the corpus is. Rows without text or language are
    ignored; without any row the model answers UNDETERMINED.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    n, found = document_frequencies(rows)
    idf = np.log((1 + n) / (1 + found)) + 1

    def features(texts: list[bytes]) -> dict[str, list]:
        counted = [ngram_counts(t.decode("utf-8", "replace")) for t in texts]
        pairs = [tf_idf(c, idf) for c in counted]
        return {"used": pa.array([p[0].astype(np.int32) for p in pairs], pa.list_(pa.int32())), "value": pa.array([p[1].astype(np.float32) for p in pairs], pa.list_(pa.float32()))}

    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("of_lang"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("of_lang") < 1_000_003 * sample
    chosen = rows.join(F.broadcast(sizes), "lang").where(drawn)  # one row per language
    found_in = chosen.select("lang", "doc_id", per_text(features, "used array<int>, value array<float>")(F.col("text")).alias("f")).select("lang", "doc_id", "f.*").toArrow()
    order = sorted(range(found_in.num_rows), key=lambda i: (found_in["doc_id"][i].as_py() or 0, found_in["lang"][i].as_py(), len(found_in["used"][i])))
    languages = sorted(set(found_in["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    index = {lang: i for i, lang in enumerate(languages)}
    row = lambda i: (found_in["used"][i].values.to_numpy(), found_in["value"][i].values.to_numpy(), index[found_in["lang"][i].as_py()])
    return train_ftrl([row(i) for i in order], languages, idf)


def identify(column: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score) of a text column; the whole text counts, and a null text has no letters."""

    def predict(texts: list[bytes]) -> dict[str, list]:
        found = [model.predict(t.decode("utf-8", "replace")) for t in texts]
        return {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}

    return per_text(predict, "lang_pred string, score double")(column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones; the rest measures accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")
