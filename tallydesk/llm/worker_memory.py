"""Operator-scoped caching in Python workers.

Spark reuses workers across an application's tasks. Tokenizers and permutation tables are expensive to build, so they
are cached across tasks. They are evicted when the operator changes, so they do not accumulate across pipeline stages.
"""

import ctypes
import gc
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa

_cache_clear_callbacks: list[Callable[[], None]] = []


def kept_for_operator[**Arguments, Value](
    build: Callable[Arguments, Value],
) -> Callable[Arguments, Value]:
    """Cache a function's most recent result until the worker switches to another operator."""
    cached_func = lru_cache(maxsize=1)(build)
    _cache_clear_callbacks.append(cached_func.cache_clear)
    return cached_func


@lru_cache(maxsize=1)
def turn_to(operator: str) -> None:
    """Clear the registered caches and release their memory to the OS if the operator changed since the last call."""
    # Sharing one allocator lets Arrow reuse memory freed by NumPy, instead of each retaining its peak allocation.
    pa.set_memory_pool(pa.system_memory_pool())
    for clear_cache in _cache_clear_callbacks:
        clear_cache()
    gc.collect()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
