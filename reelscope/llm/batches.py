"""Functions over batches of rows that leave little memory behind."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def _give_back() -> None:
    pa.default_memory_pool().release_unused()
    # Only some C libraries can trim their heap.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch
        del batch


def lean(function: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``function``, a generator over batches, giving memory back to the system between them
    and at its end. Otherwise the Python process, which lives on for other tasks, keeps what
    its largest batches took, while the JVM beside it needs the memory."""

    @wraps(function)
    def leaner(batches: Iterator[pa.RecordBatch], *args, **options) -> Iterator[pa.RecordBatch]:
        yield from function(_each(batches), *args, **options)
        _give_back()

    return leaner
