"""Chat formatting that is proven by reading it back.

Every turn is rendered with a small grammar of control strings. A turn that
contains one of them, or whose plain rendering does not parse back to itself (it
has something that looks like an escape), is escaped; all others stay as written.
The whole conversation is then parsed again and compared with its source.
Everything is built-in expressions, with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<s>[INST]", "[/INST]", "</s>"  # a turn is OPEN role BODY text CLOSE
# Every control string begins with one of the first two; the escape character itself comes first when escaping, last when reading.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("[", "\\s"))
CONTROL = r"</?s>|\[/?INST\]"
TRAINED_ROLE = "assistant"  # the role whose texts carry the loss


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BODY), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """Turns of a formatted text as an array of (role, text): cut at CLOSE, then at the first BODY, then unescape."""
    pieces = F.split(formatted, rf"\Q{CLOSE}\E", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, BODY, 1)
        text = F.substr(piece, F.length(role) + len(BODY) + 1)
        return F.struct(unescape(F.substr(role, F.lit(len(OPEN) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text) with the text to train on.

    Returns conv_id, ``formatted``, ``turns`` (role and text as read back from
    it) and ``loss_spans`` (start and end of each assistant text in
    ``formatted``, in characters from 0). A null role or text counts as empty;
    rows with equal turn numbers are ordered by role and text, and repeated
    rows are turns of their own; a null conv_id is a conversation too. Other
    columns are ignored; an empty table gives an empty result. The job fails
    should a conversation not read back as it was written. A conversation
    becomes one value, so it has to fit the two gigabytes of a Spark string.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    as_written = F.array(F.struct("role", "text"))
    fits = (parse(render(F.col("role"), F.col("text"))) == as_written) & ~F.concat_ws(" ", "role", "text").rlike(CONTROL)
    written = lambda name: F.when(F.col("fits"), F.col(name)).otherwise(escape(F.col(name)))
    rendered = source.withColumn("fits", fits).withColumns({"out_role": written("role"), "out_text": written("text")}).withColumn("out", render(F.col("out_role"), F.col("out_text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = rendered.withColumn("at", F.coalesce(F.sum(F.length("out")).over(before), F.lit(0)))
    begin = F.col("at") + F.length("out_role") + len(OPEN) + len(BODY)
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct(begin.alias("start"), (begin + F.length("out_text")).alias("end")))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "out", "role", "text", span.alias("span")))).alias("all"))
    formatted = whole.select("conv_id", "all", F.array_join(F.transform("all", lambda t: t["out"]), "").alias("formatted"))
    read = formatted.withColumn("turns", parse(F.col("formatted")))
    same = F.col("turns") == F.transform("all", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(same, F.col("turns")).otherwise(F.raise_error(F.concat(F.lit("conversation does not read back: "), F.col("conv_id").cast("string"))).cast(read.schema["turns"].dataType))
    spans = F.filter(F.transform("all", lambda t: t["span"]), lambda s: s.isNotNull())
    return read.select("conv_id", "formatted", checked.alias("turns"), spans.alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what ``format_conversations`` wrote, to compare corpora without their texts.

    The trained text is cut out of ``formatted`` by ``loss_spans``, as a training job would read it.
    """
    joined = lambda turns, line: F.array_join(F.transform(turns, line), "")
    everything = joined(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = joined(F.col("loss_spans"), lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
