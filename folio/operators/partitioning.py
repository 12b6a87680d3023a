"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_partitions(
    df: DataFrame, key: str, scan: DataFrame | None = None, min_partitions: int | None = None
) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its input scan has fewer partitions than the cluster has cores.

    A Parquet row group is never split, so a small table written as one row
    group is scanned by one task, and all per-row text work would run on one
    core. Large inputs already have many partitions and are returned
    unchanged, with no extra shuffle.

    Call it right after a read: ``scan`` (default ``df``) must be a file scan
    with only narrow steps on top, so counting its partitions lists files
    and runs no job.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    source = df if scan is None else scan
    if source.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
