"""Toxicity scores from a bidirectional gated recurrent network over words and their characters, trained in numpy.

A text is scored in windows that begin at every word. Each word enters as its own
embedding next to the mean embedding of its character n-grams; attention
weighs the hidden states of a window, and a document is as toxic as its worst
window. Only documents carry labels, so training picks the window of each
document that the current model finds worst, fits those, and repeats.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.llm.text import per_text, read_table, words
from pestwatch.session import ship_package

WINDOW = 16  # words
PLACES = 2048  # windows scored at once: their states fit a processor's cache
HIDDEN, WORD_DIM, CHAR_DIM, CHAR_BITS = 8, 8, 8, 15
SAMPLE = 1_500  # labelled documents per class: the size of the sample that the network is fitted on
MIN_TEXTS = 8  # sampled documents that must hold a word before it gets an embedding of its own
KNOWN_WORDS = 300_000  # a worker forgets its words beyond this many, to bound its memory
STRIP = b".,;:!?\"'()[]"


def gram_buckets(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of 3, 4 and 6 bytes of each word with its borders marked, as (word number, bucket) arrays; an empty word has none."""
    marked = [b"^%b$" % w if w else b"" for w in distinct]
    sizes = np.array([len(m) for m in marked], np.int64)
    codes = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    word, left = np.repeat(np.arange(len(distinct)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    owners, buckets, hashed = [], [], codes
    for n in range(2, 7):
        hashed = hashed[: max(0, len(codes) - n + 1)] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :]
        if n in (3, 4, 6):
            inside = left[: len(hashed)] >= n
            owners.append(word[: len(hashed)][inside])
            buckets.append(((hashed[inside] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - CHAR_BITS)).astype(np.int64))
    order = np.argsort(owner := np.concatenate(owners), kind="stable")
    return owner[order], np.concatenate(buckets)[order]


def window_count(n: int) -> int:
    """Windows over a text of n words: one from each word on that has enough words after it, and at least one."""
    return max(1, n - WINDOW + 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Parameters, scoring and gradients; ``vocabulary`` numbers the known words from 2 on (0: no word, 1: unknown)."""

    def __init__(self, vocabulary: dict[bytes, int], seed: int = 3):
        rng, wide = np.random.default_rng(seed), WORD_DIM + CHAR_DIM
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.p = {"word": draw(len(vocabulary) + 2, WORD_DIM, scale=0.1), "char": draw(1 << CHAR_BITS, CHAR_DIM, scale=0.3)}
        for side in ("f", "b"):  # forward and backward; gates are update, reset, candidate
            self.p |= {f"{side}_in": draw(wide, 3 * HIDDEN, scale=0.3), f"{side}_rec": draw(HIDDEN, 3 * HIDDEN, scale=0.3), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}
        self.p |= {"attend": draw(2 * HIDDEN, scale=0.3), "out": draw(2 * HIDDEN, scale=0.3), "out_bias": np.full(1, -1, np.float32)}
        self.forget()

    def forget(self) -> None:
        """Drop what was computed per word; needed after the parameters change."""
        self.index: dict[bytes, int] = {}
        self.projected = {side: np.zeros((0, 3 * HIDDEN), np.float32) for side in ("f", "b")}

    def inputs(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of words, with their numbers and the matching (words, n-gram buckets) pairs for the gradient."""
        ids = np.array([0 if w == b"" else self.vocabulary.get(w, 1) for w in distinct], np.int64)
        owner, bucket = gram_buckets(distinct)
        sizes = np.bincount(owner, minlength=len(distinct))
        chars = np.zeros((len(distinct), CHAR_DIM), np.float32)
        full = sizes > 0
        if full.any():
            sums = np.add.reduceat(self.p["char"][bucket], (np.cumsum(sizes) - sizes)[full], axis=0)
            chars[full] = sums / sizes[full, None]
        return np.concatenate([self.p["word"][ids], chars], axis=1), ids, np.stack([owner, bucket])

    def slide(self, inputs: dict[str, np.ndarray]) -> np.ndarray:
        """Logit of the window from each place of a row of words, as ``run`` gives it, from projected inputs (side -> gates by places)."""
        n = inputs["f"].shape[1] - WINDOW + 1
        read = np.stack([self.p["attend"], self.p["out"]])
        seen = np.zeros((WINDOW, 2, n), np.float32)  # what attention and output read from the state of each word
        for side, own in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            h, rec = np.zeros((HIDDEN, n), np.float32), np.ascontiguousarray(self.p[f"{side}_rec"].T)
            for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
                x, r = inputs[side][:, t : t + n], rec @ h
                both, new = r[: 2 * HIDDEN], r[2 * HIDDEN :]
                both += x[: 2 * HIDDEN]
                both *= 0.5
                np.tanh(both, out=both)  # 0.5 + 0.5 * tanh(x / 2) is the sigmoid of x
                both *= 0.5
                both += 0.5
                new *= both[HIDDEN:]
                new += x[2 * HIDDEN :]
                np.tanh(new, out=new)
                h -= new
                h *= both[:HIDDEN]
                h += new
                seen[t] += read[:, own] @ h
        a = np.exp(seen[:, 0] - seen[:, 0].max(axis=0))
        return (a * seen[:, 1]).sum(axis=0) / a.sum(axis=0) + self.p["out_bias"]

    def run(self, gates: dict[str, np.ndarray], keep: bool = False) -> tuple[np.ndarray, dict]:
        """Logit of each window from its projected inputs (side -> places by windows by gates)."""
        n, kept, states = gates["f"].shape[1], {}, []
        for side in ("f", "b"):
            h, rec, out, steps = np.zeros((n, HIDDEN), np.float32), self.p[f"{side}_rec"], np.empty((WINDOW, n, HIDDEN), np.float32), []
            for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
                x, r = gates[side][t], h @ rec
                both = sigmoid(x[:, : 2 * HIDDEN] + r[:, : 2 * HIDDEN])
                update, reset, back = both[:, :HIDDEN], both[:, HIDDEN:], r[:, 2 * HIDDEN :]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * back)
                if keep:
                    steps.append((t, h, update, reset, back, new))
                h = out[t] = new + update * (h - new)
            states.append(out)
            kept[side] = steps
        h = np.concatenate(states, axis=2)
        a = h @ self.p["attend"]
        a = np.exp(a - a.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", a, h)
        return pooled @ self.p["out"] + self.p["out_bias"], kept | {"h": h, "a": a, "pooled": pooled}

    def gradients(self, windows: list[list[bytes]], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy of padded windows and its gradient for every parameter."""
        distinct = sorted({w for window in windows for w in window})
        place = {w: i for i, w in enumerate(distinct)}
        at = np.array([[place[w] for w in window] for window in windows]).T
        x, ids, (owner, bucket) = self.inputs(distinct)
        logits, k = self.run({s: (x @ self.p[f"{s}_in"] + self.p[f"{s}_bias"])[at] for s in ("f", "b")}, keep=True)
        prob = sigmoid(logits)
        loss = float(-np.mean(np.log(np.where(labels == 1, prob, 1 - prob) + 1e-9)))
        g = {name: np.zeros_like(v) for name, v in self.p.items()}
        d_logit = ((prob - labels) / len(labels)).astype(np.float32)
        g["out"], g["out_bias"] = d_logit @ k["pooled"], d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * self.p["out"]
        d_a = np.einsum("nh,tnh->tn", d_pooled, k["h"])
        d_score = k["a"] * (d_a - (k["a"] * d_a).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, k["h"])
        d_h = k["a"][:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for s, cut in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            rec, carried = self.p[f"{s}_rec"], 0
            d_projected = np.zeros((len(distinct), 3 * HIDDEN), np.float32)
            for t, before, update, reset, back, new in reversed(k[s]):
                d = d_h[t][:, cut] + carried
                d_new = d * (1 - update) * (1 - new**2)
                d_update, d_reset = d * (before - new) * update * (1 - update), d_new * back * reset * (1 - reset)
                d_rec = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                g[f"{s}_rec"] += before.T @ d_rec
                carried = d * update + d_rec @ rec.T
                np.add.at(d_projected, at[t], np.concatenate([d_update, d_reset, d_new], axis=1))
            g[f"{s}_in"], g[f"{s}_bias"] = x.T @ d_projected, d_projected.sum(axis=0)
            d_x += d_projected @ self.p[f"{s}_in"].T
        np.add.at(g["word"], ids, d_x[:, :WORD_DIM])
        if len(bucket):
            np.add.at(g["char"], bucket, (d_x[:, WORD_DIM:] / np.maximum(1, np.bincount(owner, minlength=len(distinct)))[:, None])[owner])
        return loss, g

    def _number(self, tokens: list[bytes]) -> np.ndarray:
        """Row of each word in the table of projected inputs, which grows by the words not met before."""
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        new = set(tokens) - self.index.keys()
        if new:
            fresh = sorted(new)
            x = self.inputs(fresh)[0]
            self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh)), strict=True))
            for s in ("f", "b"):
                self.projected[s] = np.concatenate([self.projected[s], x @ self.p[f"{s}_in"] + self.p[f"{s}_bias"]])
        return np.fromiter(map(self.index.__getitem__, tokens), np.int64, len(tokens))

    def window_logits(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Logits of all windows of each text, given as words; a text without words has one window of padding."""
        flat = self._number([w for text in texts for w in text + [b""] * (WINDOW - len(text))])
        out = np.empty(len(flat) - WINDOW + 1, np.float32)
        for i in range(0, len(out), PLACES):
            rows = flat[i : i + PLACES + WINDOW - 1]
            out[i : i + PLACES] = self.slide({s: np.ascontiguousarray(self.projected[s][rows].T) for s in ("f", "b")})
        ends = np.cumsum([max(WINDOW, len(t)) for t in texts])
        return [out[end - max(WINDOW, len(t)) : end - WINDOW + 1] for t, end in zip(texts, ends, strict=True)]


def clean_words(text: bytes) -> list[bytes]:
    """Words of a text in lower case, without the punctuation around them."""
    return [w.strip(STRIP) or w for w in words(text.lower())]


def heaviest_window(text: list[set[bytes]], weight: dict[bytes, float]) -> int:
    """First word of the window with the largest sum of weights, where each form in a window counts once."""
    change, last = np.zeros(len(text) + 1), {}
    for i, found in enumerate(text):
        for form in found:
            if w := weight.get(form, 0):
                change[max(last.get(form, -1) + 1, i - WINDOW + 1, 0)] += w  # windows in which the form stands here first
                change[i + 1] -= w
                last[form] = i
    return int(np.cumsum(change)[: window_count(len(text))].round(6).argmax())


def train(texts: list[list[bytes]], labels: np.ndarray, rounds: int = 3, steps: int = 250, batch: int = 128, rate: float = 0.01, seed: int = 5) -> ToxicityNetwork:
    """Fit the network on documents (lists of words) with 0/1 labels.

    The first windows are picked by how much more often their words occur in
    toxic documents; later ones by the network itself. Clean documents give
    their worst window and a random one.
    """
    rng = np.random.default_rng(seed)
    forms = lambda text: {form for w in set(text) for form in (w, b"^" + w[:4], b"^" + w[:6])}  # a word and what it begins with
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels.tolist(), strict=True):
        seen[label].update(forms(text))
    common = {f for f in seen[0].keys() | seen[1].keys() if seen[0][f] + seen[1][f] >= MIN_TEXTS}
    net = ToxicityNetwork({w: i + 2 for i, w in enumerate(sorted(f for f in common if f[:1] != b"^"))})
    totals = np.bincount(labels, minlength=2) + 1
    odds = lambda f: np.log((seen[1][f] + 0.5) / totals[1]) - np.log((seen[0][f] + 0.5) / totals[0])
    lean = {f: max(0.0, odds(f)) / np.sqrt(1 / (seen[0][f] + 0.5) + 1 / (seen[1][f] + 0.5)) for f in common}  # in standard errors
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in net.p.items()}
    toxic, clean, step = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0), 0
    if not len(toxic) or not len(clean):
        net.p["out"][:], net.p["out_bias"][:] = 0, 4 if len(toxic) else -4
        return net

    def window(text: list[bytes], start: int) -> list[bytes]:
        part = text[start : start + WINDOW]
        return part + [b""] * (WINDOW - len(part))

    for turn in range(rounds):
        if turn:
            net.forget()
            worst = [int(z.argmax()) for z in net.window_logits(texts)]
        else:
            squares = {f: x**2 for f, x in lean.items() if x}
            worst = [heaviest_window([forms([w]) for w in t], squares) for t in texts]
        for _ in range(steps):
            bad, good = rng.choice(toxic, batch // 4), rng.choice(clean, batch * 3 // 8)
            windows = [window(texts[i], worst[i]) for i in [*bad, *good]] + [window(texts[i], int(rng.integers(window_count(len(texts[i]))))) for i in good]
            _, g = net.gradients(windows, np.repeat([1, 0], [len(bad), 2 * len(good)]))
            step += 1
            for name, (m, v) in moments.items():
                m += 0.1 * (g[name] - m)
                v += 0.001 * (g[name] ** 2 - v)
                net.p[name] -= rate * (m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6) + 1e-3 * net.p[name])
    net.forget()
    return net


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityNetwork:
    """Fit on about ``sample`` documents per class of ``labels`` (doc_id, toxic), drawn by a hash of doc_id, with their whole texts.

    Only the drawn ids meet the texts of ``docs`` (doc_id, text), so these are not shuffled. Rows without an id, a text or
    a label are ignored; repeated ones count as often as they occur in ``docs``. Without any, every text scores near 0.
    """
    rows = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    sizes = rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("of_class"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) * F.col("of_class") < 1_000_003 * sample
    ids = rows.join(F.broadcast(sizes), "toxic").where(drawn).select("doc_id", "toxic")
    picked = docs.where("text IS NOT NULL").join(F.broadcast(ids), "doc_id").select("doc_id", "toxic", F.col("text").cast("binary").alias("text")).toArrow()
    held = sorted((doc_id, toxic, clean_words(text)) for doc_id, toxic, text in zip(*[c.to_pylist() for c in picked.columns], strict=True))
    return train([text for *_, text in held], np.array([toxic for _, toxic, _ in held], np.int64))


def score_toxicity(column: Column, network: ToxicityNetwork) -> Column:
    """Probability between 0 and 1 that a text is toxic: that of its worst window. A null text counts as empty."""

    def score(texts: list[bytes]) -> pa.Array:
        out: list[float] = []
        part: list[list[bytes]] = []
        held = 0
        for text in [*texts, None]:
            if text is not None:
                part.append(clean_words(text))
                held += len(part[-1])
            if part and (text is None or held > 200_000):
                out += [float(sigmoid(z.max())) for z in network.window_logits(part)]
                part, held = [], 0
        return pa.array(out, pa.float64())

    return per_text(score, "double")(column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones; the rest measures accuracy."""
    ship_package(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    network = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_toxicity(F.col("text"), network).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
