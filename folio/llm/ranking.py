"""Places of rows within their groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.storage import stored

# Spark's increasing ids hold the partition above this many bits and the row within it below.
ROW_BITS = 33


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``position``, each row's place from 0 in its group in the order of the columns ``order``, and the group's ``size``.

    Rows are dealt out by ranges of group and order and written once, so a
    group that holds most rows is spread over many tasks. Only the number of
    rows of each group in each partition is added up, never rows. The group
    must not be null; rows that are equal in ``order`` may take any order.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    kept = stored(dealt.withColumn("_row", F.monotonically_increasing_id()), "ranked")
    kept = kept.withColumn("_part", F.shiftright("_row", ROW_BITS))
    runs = kept.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")
    runs = runs.select(group, "_part", start.alias("_start"), F.sum("_n").over(Window.partitionBy(group)).alias("size"))
    placed = kept.join(runs, [group, "_part"])
    return placed.select(*rows.columns, (F.col("_row") + F.col("_start")).alias("position"), "size")
