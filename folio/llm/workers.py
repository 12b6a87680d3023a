"""Memory of the Python workers in which a table's batches are computed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(function: BatchFunction) -> BatchFunction:
    """``function`` for ``mapInArrow``, which then gives unused memory back to the system when its task ends.

    Spark keeps workers for later tasks, and Arrow keeps the memory of batches
    that are gone. So without this an executor holds the largest batches of
    every worker it ever used, idle ones included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run
