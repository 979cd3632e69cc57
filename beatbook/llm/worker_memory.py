"""Limit a Python worker's memory footprint to what its current step needs.

Spark reuses workers across jobs, and their memory counts toward the executor's limit in addition to the JVM's.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)

Made = TypeVar("Made")


@lru_cache(maxsize=1)
def remembered(make: Callable[..., Made], *arguments: Hashable) -> Made:
    """Return `make(*arguments)`, caching the latest result across tasks until `clear_worker_cache` is called."""
    return make(*arguments)


def clear_worker_cache() -> None:
    """Evict the worker's cached object, if any, and release its memory."""
    if remembered.cache_info().currsize:
        remembered.cache_clear()
        gc.collect()
        release_unused()


def release_unused() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators would otherwise each stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(ctypes.c_size_t(0))
