"""The folder that a cluster shares, and intermediate tables in it that last as long as the application."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# The folder that each application made for its intermediate tables, by application and shared folder.
_RUN_ROOTS: dict[tuple[str, str], str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and read-back copies go here,
    so every executor sees them and they survive the loss of any one machine.
    A session on one machine that names none gets a new temporary folder; on
    a cluster the setting is required.
    """
    context = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not base:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def _path(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir`, deleted when the application ends."""
    key = (spark.sparkContext.applicationId, shared_dir(spark))
    if key not in _RUN_ROOTS:
        root = f"{key[1]}/application-{uuid.uuid4().hex[:12]}"
        path, files = _path(spark, root)
        files.mkdirs(path)
        files.deleteOnExit(path)
        _RUN_ROOTS[key] = root
    return f"{_RUN_ROOTS[key]}/{name}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_run_dir` gave out, before the application ends."""
    if path.rpartition("/")[0] not in _RUN_ROOTS.values():
        raise ValueError(f"{path} is not a folder of this application")
    folder, files = _path(spark, path)
    files.delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Everything above runs once however often the result is used, and a lost
    executor costs only the tasks that it was running.
    """
    return stored_at(df, new_run_dir(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
