"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import json
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestwatch import config


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stored tables, snapshots and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every
    executor must be able to reach it, so a machine-local default is never
    invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, **params) -> str:
    """Stable folder of one job for one set of inputs, parameters and library version.

    Reruns of the same job reuse the folder (stored results, stream
    checkpoints); a new library version starts from a fresh one, so state
    written by older code is never served as a result of newer code.
    """
    from pestwatch import __version__

    key = json.dumps({**params, "_version": __version__}, sort_keys=True, default=str)
    digest = hashlib.sha256(key.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/pestwatch/{job}/{digest}"


def params_hash(**params) -> str:
    """Short hash that names a parameter set in stored results."""
    key = json.dumps(params, sort_keys=True, default=str)
    return hashlib.sha256(key.encode()).hexdigest()[:16]


def file_stamp(df: DataFrame) -> tuple:
    """Name, size and modification time of each file that ``df`` reads: it changes when a table is rewritten in place."""
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    stamps = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((name, status.getLen(), status.getModificationTime()))
    return tuple(stamps)


# Outcome of the size check per application, plan and bound.
_SMALL: dict = {}


def broadcast_if_small(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a dimension only when a row count proves it small.

    Beyond the bound the frame is returned as it is, and the planner (with
    AQE) picks a shuffled join instead. The count stops at ``max_rows + 1``
    and its outcome is remembered per application and plan, so a watch list
    used by several joins of one run is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    small = _SMALL.get(key)
    if small is None:
        small = _SMALL[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


@contextmanager
def lean_jobs(spark: SparkSession, batch_bytes: int = 1 << 22) -> Iterator[None]:
    """Jobs that run inside leave no shuffle files behind and pass about ``batch_bytes`` at once to Python.

    It suits a chain of jobs that each store their result: the next one reads
    what was stored, never the shuffles before it. A batch lies outside the
    heap, once in the executor and once in the Python worker of each task. The
    session's own settings hold again afterwards.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": f"{batch_bytes}b", "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that do not have it installed.

    Steps that run Python on executors call this. Once per application it
    zips the package on the driver and hands the file to Spark, which serves
    it to every executor, whatever kind of store the work folder lies in.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="pestwatch-package-")) / "pestwatch.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(package.rglob("*.py")):
            archive.write(path, path.relative_to(package.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(sc.applicationId)
