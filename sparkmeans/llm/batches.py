"""Arrow batches cut to a bounded amount of text, and tasks that give their memory back.

Python workers outlive their tasks and are used for the next ones, also of other jobs. Memory that
a task has freed stays with the worker's allocators, so it would add up over all workers of an
executor, most of which may be idle.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_size(batches: Iterable[pa.RecordBatch], column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``limit`` bytes of text; a longer text is one of its own.

    The column holds the texts or their numbers of bytes. What was freed after a piece is given back before the next.
    """
    for batch in batches:
        sizes = batch.column(column)
        if not pa.types.is_integer(sizes.type):
            sizes = pc.binary_length(sizes)
        ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            release_memory()
            start = stop


def release_memory() -> None:
    """Returns to the system what this process has freed."""
    pa.default_memory_pool().release_unused()
    # Only glibc keeps freed memory that it has to be asked for.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def released[T](work: Callable[..., T], *args: object) -> T:
    """What ``work`` returns, after which the memory it has used for that is given back."""
    try:
        return work(*args)
    finally:
        release_memory()


def releasing(
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``task``, as mapInArrow takes it, giving its memory back when it ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run
