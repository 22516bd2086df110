"""Memory management for the Python workers that Spark reuses across tasks."""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused memory to the operating system before and after the wrapped block.

    The Arrow and NumPy allocators each retain freed memory. A worker that runs several operators in
    sequence would otherwise hold the sum of their peak memory usage for its entire lifetime.
    """
    _release_memory()
    yield
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
