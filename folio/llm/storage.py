"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import stored

# Stands for a missing id in arrays of numbers.
MISSING = -(1 << 63)


def free_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    taken, name = {c.lower() for c in df.columns}, "_row"
    while name in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a number that no other row has and that a row keeps however often the result is used.

    Only rows that come straight from files are read in the same order each
    time, so any other input is stored first.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.children().head()
    if plan.nodeName() != "LogicalRelation":
        df = stored(df, "numbered")
    # Counted across partitions, since small numbers take less room.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return df.withColumn(name, place * max(1, df.rdd.getNumPartitions()) + F.spark_partition_id())
