"""Shared pieces of the text operators: reading tables, words, and columns computed by Python on Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch.session import work_dir

# Characters that separate words, as a regular expression class: the ASCII white space.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared work folder: like a checkpoint, in a third of the space for narrow rows."""
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: ``bytes.split`` parts them at ASCII white space only, as all operators here define them."""
    return text.split()


def portions(texts: list[bytes], size: int = 1 << 22) -> Iterator[slice]:
    """Slices of a list of texts that hold about ``size`` bytes each, so that a worker works on a few texts at a time."""
    start = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or i == len(texts):
            yield slice(start, i)
            start, held = i, 0


def per_text(function: Callable[[list], dict[str, list] | list], returns: str) -> Callable[[Column], Column]:
    """A column function computed in Python from the UTF-8 bytes of a text column, one Arrow batch at a time.

    ``function`` takes the list of texts (bytes; null is given as empty bytes)
    and returns a list, or a dict of lists for a struct. It is marked as
    nondeterministic only to keep the optimizer from running it twice where a
    filter and a projection both use it.
    """

    def batch(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # of the batch before: workers live on through many jobs
        out = function([x or b"" for x in texts.to_pylist()])
        if isinstance(out, dict):
            return pa.StructArray.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out.values()], names=list(out))
        return out if isinstance(out, pa.Array) else pa.array(out)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(batch, returns).asNondeterministic()
    return lambda column: udf(column.cast("binary"))


def fresh_name(taken: list[str], name: str) -> str:
    """``name``, lengthened until it clashes with no column in ``taken`` (Spark ignores case)."""
    lower = {x.lower() for x in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name
