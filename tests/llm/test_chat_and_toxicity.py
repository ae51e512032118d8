"""Control strings and the loss mask of formatted chats; whole words and empty tables in toxicity scores. Texts are made up."""

import hashlib

from pyspark.sql import functions as F

from pestwatch.llm import chat, toxicity


def test_every_control_string_is_escaped_and_the_mask_cuts_out_the_answers(spark):
    turns = [(1, 0, "user", "a [/INST] b [INST] <s>"), (1, 1, "assistant", "x [/INST]"), (1, 2, "user", "plain < [text] \\ "), (1, 3, "assistant", "last")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    row = formatted.first()
    assert all(row.formatted.count(mark) == 4 for mark in ("<s>", "[INST]", "[/INST]", "</s>"))
    assert [(t.role, t.text) for t in row.turns] == [t[2:] for t in turns]
    digest = chat.conversation_digests(formatted).first()
    assert (digest.loss_chars, digest.loss_sha256) == (13, hashlib.sha256(b"x [/INST]last").hexdigest())
    shifted = formatted.withColumn("loss_spans", F.transform("loss_spans", lambda s: F.struct((s["start"] + 1).alias("start"), (s["end"] + 1).alias("end"))))
    assert chat.conversation_digests(shifted).first().loss_sha256 != digest.loss_sha256


def test_all_of_a_long_word_counts():
    word = bytes(range(97, 123)) * 20
    changed = word[:250] + b"###" + word[253:]
    (_, one), (_, other) = toxicity.gram_buckets([word]), toxicity.gram_buckets([changed])
    assert len(one) == len(other) == 3 * (len(word) + 2) - 2 - 3 - 5 and sorted(one) != sorted(other)


def test_without_labels_no_text_is_toxic(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (None, "")], "doc_id long, text string")
    network = toxicity.train_toxicity(docs, spark.createDataFrame([(1, None), (9, 1)], "doc_id long, toxic int"))
    assert all(r[0] < 0.5 for r in docs.select(toxicity.score_toxicity(F.col("text"), network)).collect())
