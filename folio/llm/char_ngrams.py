"""Character n-grams of whole texts as hashed feature numbers, and bounded training samples.

N-grams are taken over UTF-8 bytes with A-Z lower-cased and every run of
other ASCII characters that are not letters read as one space, so an
accented letter counts as two characters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_TABLE = _LETTER.tobytes()

# Parts in which a large group is sampled.
SLICES = 64

_STEP, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def ngram_bins(text: str | None, n: int, bits: int) -> np.ndarray:
    """The feature number, below ``2 ** bits``, of every n-gram of ``text`` in order.

    The text counts as standing between two spaces. Null and empty texts
    give the n-grams of the spaces alone, if any fit.
    """
    lettered = (text or "").encode("utf-8", "surrogatepass").translate(_TABLE).split()
    data = np.frombuffer(b" " + b" ".join(lettered) + b" ", np.uint8)
    count = len(data) - n + 1
    if count <= 0:
        return np.empty(0, np.int64)
    code = data[:count].astype(np.uint64)
    for k in range(1, n):
        code = code * _STEP + data[k : count + k]
    return ((code * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64)


def held_out(doc_id: Column | str, parts: int, part: int = 2) -> Column:
    """Whether a document is kept out of training: its id's checksum falls in ``part`` of ``parts``; never null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % parts == part, F.lit(False))


def bounded_sample(ids: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of every ``group``, chosen by a hash of ``key`` whatever the partitioning.

    Pass narrow rows. They are first dealt out to SLICES parts of each group,
    which keep their own first ``rows``, so the task that settles a group
    never receives more than SLICES times that, however large the group is.
    """
    sliced = ids.withColumn("_slice", F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)))
    for parts in ([group, "_slice"], [group]):
        order = Window.partitionBy(*parts).orderBy(F.xxhash64(key), key)
        sliced = sliced.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows).drop("_rank")
    return sliced.drop("_slice")
