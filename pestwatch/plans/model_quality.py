"""How well the image model tells the pest from its look-alikes, measured on photos that experts have reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pestwatch import config
from pestwatch.session import job_dir
from pestwatch.sources.tables import read_table


def rank_sums(margins: DataFrame, frozen: str) -> DataFrame:
    """Per model version, the pairs of one invasive and one other photo in which the invasive one ranks higher.

    ``margins`` has one row per version and distinct margin, with the numbers of both kinds of photos. Ties count half.
    The rows are sorted over all tasks and written to ``frozen``; each task counts the other photos below a margin in
    its own part, and a small table of totals adds those of the parts before it. No photos are compared in pairs.
    """
    ranged = margins.repartitionByRange("model_version", "margin").withColumn("part", F.spark_partition_id())
    ranged.write.mode("overwrite").parquet(frozen)
    ranged = margins.sparkSession.read.schema(ranged.schema).parquet(frozen)
    before = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    parts = ranged.groupBy("model_version", "part").agg(F.sum("others").alias("n"))
    parts = parts.select("model_version", "part", total("n", before("model_version", by="part")).alias("below"))
    within = ranged.withColumn("inside", total("others", before("model_version", "part", by="margin"))).join(parts, ["model_version", "part"])
    won = F.col("invasive").cast("decimal(38,1)") * (F.col("below") + F.col("inside") + F.col("others") / F.lit(2).cast("decimal(2,0)"))
    return within.groupBy("model_version").agg(F.sum(won.cast("decimal(38,1)")).alias("won"))


def photo_model_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and exact AUC of every model version in the stored scores.

    A photo counts if experts named its class and the model gave two finite values. A version without such photos has
    zero counts and null measures.
    """
    scores, truth = read_table(spark, base, "photo_scores"), read_table(spark, base, "photo_truth")
    first, second = (F.get("logits", F.lit(i)).cast("double") for i in (0, 1))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    judged = scores.where((F.size("logits") == 2) & finite(first) & finite(second)).join(
        truth.where(F.col("true_class").isin(config.INVASIVE, config.NON_INVASIVE)), "url"
    )
    is_pest = F.col("true_class") == config.INVASIVE
    margins = judged.groupBy("model_version", (first - second).alias("margin")).agg(F.count_if(is_pest).alias("invasive"), F.count_if(~is_pest).alias("others"))

    says_pest = F.col("margin") >= 0
    count = lambda kind, condition: F.sum(F.when(condition, F.col(kind)).otherwise(0))
    counts = margins.groupBy("model_version").agg(
        count("invasive", says_pest).alias("tp"), count("others", says_pest).alias("fp"), count("invasive", ~says_pest).alias("fn"), count("others", ~says_pest).alias("tn")
    )
    won = rank_sums(margins, f"{job_dir(spark, 'photo_model_accuracy', base=base)}/margins")
    measured = scores.select("model_version").distinct().join(counts, "model_version", "left").join(won, "model_version", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    pairs = (tp + fn).cast("double") * (fp + tn)
    return measured.select(
        "model_version", "tp", "fp", "fn", "tn", F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"), F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"), F.try_divide(F.col("won").cast("double"), pairs).alias("auc"),
    )
