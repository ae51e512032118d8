"""Language-model scores of texts: a bigram model with Katz backoff.

Counts are discounted by Good-Turing estimates. What the pairs after a word
give up goes to the words not seen after it, in proportion to their own
probability, so that the probabilities after every word sum to one. Counts lie
in a table partitioned by order. The most frequent entries are sent to all
tasks, up to a fixed size; texts that need others find them by a join.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pestwatch.llm.text import per_text, read_table, stored, words
from pestwatch.session import lean_jobs, ship_package, work_dir

DISCOUNTED = 9  # counts up to this one are discounted
HEAD_ENTRIES = 4_000_000  # of each table, 16 bytes each: the most that is sent to every task
BEGIN, END, ALONE = 1, 2, 0  # codes before the first word and after the last; ALONE marks the count of a single word


def token_codes(text: bytes) -> np.ndarray:
    """Codes of the words of a text in lower case, then END."""
    tokens = words(text.lower())
    return np.append(np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)), np.uint64(END))


def histories(codes: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(BEGIN), codes[:-1])


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One code for each pair: that of the first word mixed with the second one's, turned by 17 bits to keep the order."""
    return before ^ (word << np.uint64(17) | word >> np.uint64(47))


def _count(batches):
    """Rows (h, w, n): pairs of a batch with their counts, and single words as (word, ALONE, n)."""
    for batch in batches:
        texts = [token_codes(t or b"") for t in batch.column(0).to_pylist()]
        if not texts:
            continue
        word, before = np.concatenate(texts), np.concatenate([histories(t) for t in texts])
        _, first, pairs = np.unique(pair_keys(before, word), return_index=True, return_counts=True)
        alone, singles = np.unique(np.append(word, np.full(len(texts), BEGIN, np.uint64)), return_counts=True)
        h, w = np.append(before[first], alone), np.append(word[first], np.full(len(alone), ALONE, np.uint64))
        order = np.argsort(h, kind="stable")  # rows of one word lie together and compress well
        columns = [h[order].view(np.int64), w[order].view(np.int64), np.append(pairs, singles)[order]]
        for i in range(0, len(h), 1 << 18):
            yield pa.RecordBatch.from_arrays([pa.array(c[i : i + (1 << 18)]) for c in columns], names=["h", "w", "n"])


def discounts(times: list[int]) -> list[float]:
    """Good-Turing factors for counts 1 to DISCOUNTED, from how many entries have each count up to one more.

    Where the counts are too few for an estimate between 0 and 1, half an occurrence is taken off.
    """
    tail = (DISCOUNTED + 1) * times[DISCOUNTED] / times[0] if times[0] else 1
    out = []
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * times[r] / (r * times[r - 1]) if times[r - 1] else 0
        factor = (ratio - tail) / (1 - tail) if tail < 1 else 0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return out


@dataclass
class KatzModel:
    """Totals of the training texts, and tables of words (key, n, value, p) and pairs (key, n, value).

    A text's log10 probability is ``begin``, plus the value of each word, plus
    the value of each pair that is in the table.
    """

    tokens: int
    vocabulary: int
    unseen: float
    begin: float
    words: DataFrame
    pairs: DataFrame


def train_katz(texts: DataFrame) -> KatzModel:
    """Count all ``texts`` (text) and store the model's tables in the work folder; a null text counts as empty."""
    spark = texts.sparkSession
    ship_package(spark)
    folder = f"{work_dir(spark)}/katz-{uuid.uuid4().hex}"
    counts = texts.select(F.col("text").cast("binary")).mapInArrow(_count, "h long, w long, n long").repartition("h").groupBy("h", "w").agg(F.sum("n").alias("n"))
    single, word = F.col("w") == ALONE, (F.col("w") == ALONE) & (F.col("h") != BEGIN)
    seen, times = Observation(), range(1, DISCOUNTED + 2)
    measures = [F.count_if(word & (F.col("n") == r)).alias(f"word{r}") for r in times] + [F.count_if(~single & (F.col("n") == r)).alias(f"pair{r}") for r in times]
    counts = counts.observe(seen, *measures, F.sum(F.when(word, F.col("n"))).alias("tokens"), F.count_if(word).alias("vocabulary"))
    counts.withColumn("order", F.when(single, 1).otherwise(2)).write.partitionBy("order").parquet(folder)
    total = seen.get
    n, vocabulary = total["tokens"] or 0, total["vocabulary"]
    table = spark.read.schema("h long, w long, n long, order int").parquet(folder)

    keep = {kind: discounts([total[f"{kind}{r}"] for r in times]) for kind in ("word", "pair")}
    freed = sum((1 - d) * r * total[f"word{r}"] for r, d in enumerate(keep["word"], 1)) / max(n, 1)
    unseen = max(freed, 0.5 / (n + 1))
    scale = (1 - unseen) / (1 - freed) if freed < 1 else 0.0

    def kept(kind: str) -> Column:
        factors = F.array(*(F.lit(float(d)) for d in keep[kind]))
        return F.col("n") * F.coalesce(F.get(factors, (F.col("n") - 1).cast("int")), F.lit(1.0))

    singles = table.where("order = 1").select(F.col("h").alias("word"), F.col("n").alias("of_word"), (kept("word") * scale / max(n, 1)).alias("p"))
    pairs = stored(table.where("order = 2").select("h", "w", "n").join(singles.select(F.col("word").alias("w"), "p"), "w")).withColumn("kept", kept("pair"))
    after = pairs.groupBy(F.col("h").alias("word")).agg(F.sum("kept").alias("kept"), F.sum("p").alias("taken"))
    mass = F.col("kept") / F.col("of_word")
    fit = F.least(F.lit(1.0), (1 - 0.5 / F.col("of_word")) / mass)  # something must be left for the unseen
    backoff = after.join(singles, "word").select("word", "of_word", fit.alias("fit"), F.log10((1 - fit * mass) / (1 - F.col("taken"))).alias("backoff")).checkpoint()

    own = F.when(F.col("word") == BEGIN, 0.0).otherwise(F.log10("p"))
    word_values = singles.join(backoff.select("word", "backoff"), "word", "left").select(F.col("word").alias("key"), F.col("of_word").alias("n"), (own + F.coalesce("backoff", F.lit(0.0))).alias("value"), "p").checkpoint()
    gain = F.log10(F.col("fit") * F.col("kept") / F.col("of_word")) - F.col("backoff") - F.log10("p")
    key = F.col("h").bitwiseXOR(F.shiftleft("w", 17).bitwiseOR(F.shiftrightunsigned("w", 47)))  # as pair_keys
    pair_values = stored(pairs.join(backoff.withColumnRenamed("word", "h"), "h").select(key.alias("key"), "n", gain.alias("value")))
    begin = word_values.where(F.col("key") == BEGIN).first()
    return KatzModel(n, vocabulary, float(np.log10(unseen)), begin.value if begin else 0.0, word_values.where(F.col("key") != BEGIN), pair_values)


def _head(table: DataFrame, entries: int) -> tuple[tuple[np.ndarray, ...], DataFrame | None]:
    """The ``entries`` most frequent rows of a table as arrays sorted by key, and the other rows, if any."""
    rest = None
    if table.count() > entries:
        least = table.groupBy("n").count().orderBy(F.desc("n")).select("n", F.sum("count").over(_by_count()).alias("so_far")).where(F.col("so_far") <= entries).agg(F.min("n")).first()[0]
        cut = F.col("n") >= (least if least is not None else 1 << 62)
        table, rest = table.where(cut), table.where(~cut)
    columns = table.select(F.col("key"), F.col("n"), F.col("value").cast("float")).toArrow()
    key, n, value = (columns.column(i).to_numpy() for i in range(3))
    order = np.argsort(key)
    return (key[order], n[order].astype(np.int32 if not len(n) or n.max() < 1 << 31 else np.int64), value[order]), rest


def _by_count():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)


def score_texts(docs: DataFrame, model: KatzModel, head_entries: int = HEAD_ENTRIES) -> DataFrame:
    """``docs`` (doc_id, text, and others) without text, plus n_tokens, n_known, base_score and score.

    ``base_score`` is the log10 probability under single-word counts smoothed by
    one half, ``score`` that of the model. Every text has at least the token
    that ends it. Equal texts share their scores; repeated rows stay. A column
    of ``docs`` that has the name of a result is replaced by it. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    (heads, word_rest), (pair_heads, pair_rest) = _head(model.words, head_entries), _head(model.pairs, head_entries)
    sent = spark.sparkContext.broadcast((heads, pair_heads))
    smoothed = np.log10(model.tokens + 0.5 * (model.vocabulary + 1))
    look_up_words, look_up_pairs, unseen, begin = word_rest is not None, pair_rest is not None, model.unseen, model.begin

    def find(keys: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code = code.view(np.int64)
        if not len(keys):
            return np.zeros(len(code), np.int64), np.zeros(len(code), bool)
        at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
        return at, keys[at] == code

    def score(texts: list[bytes]) -> dict:
        (key, n, value), (pair_key, _, pair_value) = sent.value
        out = {"n_tokens": [], "n_known": [], "base": [], "lm": [], "words": [], "pairs": []}
        for text in texts:
            codes = token_codes(text)
            at, known = find(key, codes)
            missing = int((~known).sum())
            out["n_tokens"].append(len(codes))
            out["n_known"].append(len(codes) - missing)
            out["base"].append(float(np.log10(n[at[known]] + 0.5).sum() + missing * np.log10(0.5) - len(codes) * smoothed))
            lm = begin + float(value[at[known]].sum(dtype=np.float64)) + missing * unseen
            joined = pair_keys(histories(codes), codes)
            at, hit = find(pair_key, joined)
            out["lm"].append(lm + float(pair_value[at[hit]].sum(dtype=np.float64)))
            out["words"].append(codes[~known].view(np.int64) if look_up_words else np.zeros(0, np.int64))
            out["pairs"].append(joined[~hit].view(np.int64) if look_up_pairs else np.zeros(0, np.int64))
        return {k: pa.array(v, pa.list_(pa.int64())) if k in ("words", "pairs") else pa.array(v) for k, v in out.items()}

    results = ("text", "n_tokens", "n_known", "base_score", "score")
    others = [c for c in docs.columns if c.lower() not in results]
    kept = [F.col("kept")[c].alias(c) for c in others]
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("kept"), "text")
    scored = docs.withColumn("s", per_text(score, "n_tokens long, n_known long, base double, lm double, words array<long>, pairs array<long>")(F.col("text"))).withColumn("text_key", F.xxhash64("text")).drop("text")
    if not (look_up_words or look_up_pairs):
        return scored.select(*kept, "s.n_tokens", "s.n_known", F.col("s.base").alias("base_score"), F.col("s.lm").alias("score"))
    scored = scored.checkpoint()
    found = None
    for name, rest in (("words", word_rest), ("pairs", pair_rest)):
        if rest is not None:
            is_word = F.lit(1 if name == "words" else 0)
            needed = scored.select("text_key", F.explode(f"s.{name}").alias("key"))
            part = needed.join(rest, "key").select("text_key", is_word.alias("known"), (is_word * (F.log10(F.col("n") + 0.5) - float(np.log10(0.5)))).alias("base"), (F.col("value") - is_word * unseen).alias("lm"))
            found = part if found is None else found.union(part)
    more = found.groupBy("text_key").agg(F.sum("known").alias("known"), F.sum("base").alias("more_base"), F.sum("lm").alias("more_lm"))
    copies = scored.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))  # each copy has sent its tokens
    share = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    joined = scored.join(more.join(copies, "text_key"), "text_key", "left")
    return joined.select(*kept, "s.n_tokens", (F.col("s.n_known") + share("known").cast("long")).alias("n_known"), (F.col("s.base") + share("more_base")).alias("base_score"), (F.col("s.lm") + share("more_lm")).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document under a model of four fifths of them; the rest shows how well it generalises."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    with lean_jobs(spark):
        model = train_katz(docs.where(~held_out))
        scored = score_texts(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
