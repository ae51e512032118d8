"""Small tables made up for the tests, with nulls, repeated rows and clashing column names among them."""

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

import corpus_pipeline
from pestwatch.llm import boilerplate, bpe, chat, decontaminate, jaccard, katz, language, quality, toxicity
from pestwatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string, n_lines int, text_key int"


def prose(seed, n, words=900):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else "site", len(t or ""), "mine", i, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def odd(spark):
    texts = [None, "", " \n ", "short", prose(1, 200), prose(1, 200), prose(2, 20_000), "x" * 50_000]
    rows = documents(spark, texts)
    return rows.union(rows.where("doc_id = 4")).union(rows.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))


def stages(spark):
    item = spark.createDataFrame([(1, prose(3, 40)), (2, None), (3, "too short")], "item_id long, text string")
    return [quality.keep_good, boilerplate.clean_lines, lambda docs: decontaminate.drop_leaking(docs, item)]


def test_filters_keep_columns_and_clean_rows_among_odd_ones(spark, odd):
    for stage in stages(spark):
        kept = stage(odd)
        assert kept.columns == odd.columns
        assert kept.where("text LIKE 'w%'").count() == odd.where("text LIKE 'w%'").count()
        assert stage(odd.limit(0)).count() == 0


def test_repeated_words_against_a_direct_count():
    rng = random.Random(0)
    for n in (0, 1, 3, 4, 30, 200):
        tokens = [b"%d" % rng.randrange(5) for _ in range(n)]
        windows = [tuple(tokens[i : i + 3]) for i in range(n - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words(tokens) == len(covered)


def test_quality_limits_follow_the_site(spark):
    clean = [prose(i, 120) for i in range(60)]
    rated = quality.rate_quality(documents(spark, [*clean, " ".join(w + "$$$" for w in prose(99, 120).split())]).fillna("site").fillna({"lang": "en"}))
    assert [r.doc_id for r in rated.where("NOT quality.kept").collect()] == [60]


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    pages = [f"{prose(i, 30)}\nAll rights reserved.\n{prose(-i - 1, 30)}\n{prose(i + 500, 9)}" for i in range(20)]
    cleaned = boilerplate.drop_boilerplate(documents(spark, [*pages, *[prose(7, 30) + "\n" + prose(8, 30)] * 9]).fillna("site"))
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert all(rows[i].n_dropped_lines == 1 and rows[i].text == pages[i].replace("All rights reserved.\n", "") for i in range(20))
    assert all(rows[i].n_dropped_lines == 0 for i in range(20, 29))


def test_short_pages_lose_their_notice_and_near_copies_stay(spark):
    short = [f"{prose(i, 30)}\nAll rights reserved." for i in range(40)]
    copied = [prose(100 + k, 20) for k in range(10)]
    near = ["\n".join([*copied[: i % 10], prose(200 + i, 20), *copied[i % 10 + 1 :]]) for i in range(60)]
    rows = {r.doc_id: r for r in boilerplate.drop_boilerplate(documents(spark, [*short, *near]).fillna("site")).collect()}
    assert all(rows[i].text == prose(i, 30) and rows[i].n_dropped_lines == 1 for i in range(40))
    assert all(rows[40 + i].text == near[i] for i in range(60))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys(range(100, 130), 100)}


def test_word_hashes_depend_on_the_word_alone():
    texts = [b"", b" \t\n", b"a", b"a\0 \0a a", "b\x0ba é\x1cé a\x85".encode(), *(prose(i, 200).encode() for i in range(20))]
    seen = {}
    for text in texts:
        hashes = jaccard.word_hashes(text).tolist()
        assert len(hashes) == len(text.split())
        for word, hashed in zip(text.split(), hashes, strict=True):
            assert seen.setdefault(word, hashed) == hashed
    assert len(set(seen.values())) == len(seen)


def classes_by_all_pairs(texts):
    """The smallest position that links can reach, for each text, from a comparison of all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    low = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low = [min(low[i], low[j]) if x in (low[i], low[j]) else x for x in low]
    return low


def shuffle_files() -> set[str]:
    """Shuffle data that the Spark session still has on disk."""
    disk = SparkContext._active_spark_context._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {str(p) for folder in disk.localDirsString() for p in Path(folder).rglob("shuffle_*.data")}


def test_near_duplicates_with_passages_that_many_texts_share(spark):
    rng = random.Random(5)
    passages = [prose(1000 + i, 60).split() for i in range(3)]
    texts = []
    for i in range(260):
        passage = passages[i % 3 if i % 4 else 0]
        start, end = rng.choice([(0, 60), (0, 60), (0, 52), (6, 60)])
        own = prose(2000 + i, rng.randrange(30), 10**6).split()
        cut = rng.randrange(len(own) + 1)
        texts.append(" ".join([*own[:cut], *passage[start:end], *own[cut:]]))
    texts += [" ".join(passages[0] + passages[1]), " ".join(passages[0] + passages[1] + passages[2][:20])]
    rows = jaccard.near_duplicates(documents(spark, texts).select("doc_id", "text")).collect()
    expected = classes_by_all_pairs(texts)
    assert 20 < len(set(expected)) < 250
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))


def test_near_duplicates_against_all_pairs(spark):
    rng, texts = random.Random(4), [None, "", "one two", "One  two", "one two three"]
    for family in range(6):
        base = prose(family, 60 + 40 * family).split()
        for edits in range(9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    rows = jaccard.near_duplicates(documents(spark, texts).select("doc_id", "text")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), part[i]) for i in range(len(texts))}


def test_one_text_of_each_class_stays_whatever_its_doc_id(spark):
    one, two, three = (prose(i, 60) for i in (1, 2, 3))
    rows = [(5, one, "a"), (5, two, "b"), (7, two + " more", "c"), (None, one, "d"), (None, three, "e"), (None, three, "e"), (9, None, "f"), (5, one, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = corpus_pipeline.ngram_jaccard_join(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.row_key for r in kept.collect()) == ["a", "b", "e", "f"]


def test_near_duplicate_classes_leave_no_shuffle_files_and_no_settings(spark):
    names = ["spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.classic.shuffleDependency.fileCleanup.enabled"]
    before, left = [spark.conf.get(n) for n in names], shuffle_files()
    docs = documents(spark, [prose(i // 2, 60) + " more" * (i % 2) for i in range(40)])
    classes = jaccard.near_duplicates(docs.select("doc_id", "text"))
    assert not shuffle_files() - left
    assert [spark.conf.get(n) for n in names] == before
    assert classes.select("component_id").distinct().count() == 20


def test_texts_are_shuffled_once_to_keep_one_of_each_class(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.ngram_jaccard_join(spark, documents(spark, [prose(i, 60) for i in range(20)]), "")
        plan = kept._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(plan) if "Scan" in line and "lang#" in line)
    above, level = [], depth(plan[at])
    for line in reversed(plan[:at]):
        if depth(line) < level:
            level = depth(line)
            above.append(line)
    assert sum("Exchange" in line for line in above) == 1


def test_leaks_are_found_with_small_edits_only(spark):
    item = prose(5, 60).split()
    edited = [*item[:30], "other", *item[31:]]
    texts = [prose(i, 300) for i in range(3)] + [f"{prose(8, 90)} {' '.join(x)}. {prose(9, 90)}" for x in (item, edited, item[:30])]
    leaks = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame([(7, " ".join(item).upper())], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(3, 7), (4, 7)}


def test_chat_reads_back_hostile_turns(spark):
    # Made-up turns that imitate control strings and escapes.
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "\\l", "\\", "b", "<", "", "\n", "é"]
    rng = random.Random(2)
    source = [(c, t, rng.choice(["user", "assistant", "</s>", None]), "".join(rng.choices(parts, k=6)) if t else None) for c in range(40) for t in range(4)]
    for row in chat.format_conversations(spark.createDataFrame(source, "conv_id long, turn int, role string, text string")).collect():
        expected = [(r or "", x or "") for c, _, r, x in source if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == expected
        assert len(row.loss_spans) == sum(r == "assistant" for r, _ in expected)


def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = bpe.WordBpe(bpe.tokenizer_config()), Tokenizer.from_file(path)
    rng = random.Random(1)
    pool = "abcdefghij ABC'st \n\t0123.,!?éüñßΣσ日本🎉"
    texts = ["", " ", "a" * 3000, "x<|endoftext|>Y", "ΑΣ", *("".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(2000))]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_language_model_learns_and_leaves_letterless_text_open(spark):
    rng = random.Random(3)
    speak = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, speak("abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(120)] + [(999, None, "aa"), (None, "abc", None)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in (speak("abcde"), speak("vwxyz"), "123 !", "")] == ["aa", "zz", "und", "und"]


def test_katz_probabilities_sum_to_one_and_need_no_head(spark):
    texts = spark.createDataFrame([(i, prose(i, 80, words=12), 1) for i in range(60)] + [(60, None, 1), (61, prose(3, 80, words=12), 1)], "doc_id long, text string, extra int")
    model = katz.train_katz(texts)
    words = {r.key: r for r in model.words.collect()}
    pairs = {r.key: r.value for r in model.pairs.collect()}
    assert pairs
    for history in (h for h in words if h != katz.END):
        backoff = 10 ** words[history].value / words[history].p
        turned = {w: int(katz.pair_keys(np.array([history]).view(np.uint64), np.array([w]).view(np.uint64)).view(np.int64)[0]) for w in words}
        total = backoff * 10**model.unseen + sum(backoff * r.p * 10 ** pairs.get(turned[w], 0.0) for w, r in words.items())
        assert total == pytest.approx(1, abs=1e-9)
    whole = {(r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in katz.score_texts(texts, model).collect()}
    joined = {(r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in katz.score_texts(texts, model, head_entries=5).collect()}
    assert whole == joined


def test_pairs_seen_once_count_as_seen(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "d b"), (4, "d c c")], "doc_id long, text string")
    model = katz.train_katz(texts)
    assert model.pairs.count() == 9  # five inside the texts and four at their borders
    tried = spark.createDataFrame([(1, "a b"), (2, "b a")], "doc_id long, text string")
    for entries in (100, 0):
        seen, unseen = (r.score - r.base_score for r in katz.score_texts(tried, model, entries).orderBy("doc_id").collect())
        assert seen > unseen


def test_toxicity_gradients_match_differences():
    net = toxicity.ToxicityNetwork({b"aa": 2, b"bb": 3})
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    windows, labels = [[b"aa", b"cc", *[b""] * (toxicity.WINDOW - 2)], [b"bb"] * toxicity.WINDOW], np.array([1, 0])
    _, gradient = net.gradients(windows, labels)
    for name, value in net.p.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), value.shape)
        value[at] += 1e-3
        up = net.gradients(windows, labels)[0]
        value[at] -= 2e-3
        down = net.gradients(windows, labels)[0]
        value[at] += 1e-3
        assert (up - down) / 2e-3 == pytest.approx(gradient[name][at], rel=0.05, abs=1e-5), name


def test_toxicity_scores_the_window_from_every_word():
    net = toxicity.ToxicityNetwork({b"w%d" % i: i + 2 for i in range(9)})
    texts = [prose(i, n, words=12).encode().split() for i, n in enumerate((0, 3, toxicity.WINDOW, 40))]
    for text, logits in zip(texts, net.window_logits(texts), strict=True):
        padded = text + [b""] * (toxicity.WINDOW - len(text))
        alone = [net.window_logits([padded[i : i + toxicity.WINDOW]])[0][0] for i in range(len(padded) - toxicity.WINDOW + 1)]
        assert logits == pytest.approx(alone, abs=1e-5)
        x = {s: np.array([net.inputs([w])[0][0] @ net.p[f"{s}_in"] + net.p[f"{s}_bias"] for w in padded[-toxicity.WINDOW :]]) for s in ("f", "b")}
        assert logits[-1] == pytest.approx(net.run({s: v[:, None] for s, v in x.items()})[0][0], abs=1e-5)


def test_heaviest_window_counts_each_form_once():
    rng, weight = random.Random(4), {b"a": 1.0, b"b": 2.5, b"c": 0.3}
    for n in (0, 5, 16, 17, 80):
        text = [set(rng.choices([b"a", b"b", b"c", *[b"x"] * 12], k=2)) for _ in range(n)]
        sums = [sum(weight.get(f, 0) for f in set().union(*text[i : i + toxicity.WINDOW])) for i in range(max(1, n - toxicity.WINDOW + 1))]
        assert sums[toxicity.heaviest_window(text, weight)] == pytest.approx(max(sums))


def test_katz_keeps_other_columns_whatever_their_names(spark):
    texts = spark.createDataFrame([(1, "a b a b c", "x", 7, 8), (2, None, "y", 7, 8)], "doc_id long, text string, s string, n_tokens int, known int")
    model = katz.train_katz(texts)
    for entries in (katz.HEAD_ENTRIES, 1):
        scored = katz.score_texts(texts, model, entries)
        assert scored.columns == ["doc_id", "s", "known", "n_tokens", "n_known", "base_score", "score"]
        assert sorted(tuple(r)[:5] for r in scored.collect()) == [(1, "x", 8, 6, 6), (2, "y", 8, 1, 1)]
    assert katz.score_texts(texts.limit(0), model).isEmpty()
