"""Exact row numbers without unbounded single-task windows.

A window with no partition, or partitioned by a hot key, sends all of its
rows through one task. Inputs proven small by a bounded count take a window
(every group is then bounded too). Larger ones are numbered from a
distributed global sort instead: range partitioning splits even a huge group
over many tasks, each row's position inside its sorted partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33), and small per-partition and per-group tables turn positions
into exact numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCAL_BITS = 33


def global_index(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``_gidx``: 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key). The sorted
    rows are written once as a reliable checkpoint together with their
    partition and in-partition position, so the input is computed once, the
    positions cannot change on a retry, and the per-partition sizes are read
    from the stored rows.
    """
    # The range partitioner samples its input before sorting it; keeping the input for the two passes
    # spares a second evaluation of everything upstream.
    source = df.persist()
    ranked = (
        source.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), LOCAL_BITS))
        .checkpoint()
    )
    source.unpersist()
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny, and its size is bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn("_gidx", F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


# Inputs of at most this many rows are numbered with a window per group: no group can be larger than the input.
SMALL_INPUT_ROWS = 100_000


def row_numbers(
    df: DataFrame, group: list[str], order: list[Column], name: str = "row_no", small_rows: int = SMALL_INPUT_ROWS
) -> DataFrame:
    """Add ``name``: 0-based row number within each ``group`` in ``order``.

    Equals ``row_number() - 1`` over (partition by group order by order).
    The input is kept while a count bounded by ``small_rows`` decides the
    method. A small input (a day's report, say) is written once as a
    reliable checkpoint and numbered by a window per group, which is bounded
    by the input. A larger one is numbered from a distributed global sort,
    so no group, however hot, is processed by a single task.
    """
    source = df.persist()
    if source.limit(small_rows + 1).count() <= small_rows:
        frozen = source.checkpoint()
        source.unpersist()
        w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
        return frozen.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
    full = [F.col(g).asc_nulls_first() for g in group] + list(order)
    indexed = global_index(source, full)
    if not group:
        return indexed.withColumnRenamed("_gidx", name).withColumn(name, F.col(name).cast("int"))
    keys = [f"_k{i}" for i in range(len(group))]
    # One row per group; AQE broadcasts it when it is small and shuffles otherwise.
    starts = indexed.groupBy(*group).agg(F.min("_gidx").alias("_start"))
    starts = starts.select(*[F.col(g).alias(k) for g, k in zip(group, keys)], "_start")
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    return (
        indexed.join(starts, cond)
        .withColumn(name, (F.col("_gidx") - F.col("_start")).cast("int"))
        .drop("_gidx", "_start", *keys)
    )
