"""Limit the memory usage of Python workers across tasks.

Spark reuses workers across stages. The Arrow and C library allocators each retain freed memory that
the other cannot reuse, so without cleanup a worker would grow to the sum of their peak usage.
"""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused memory from both allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Wrap ``task`` to release unused memory before and after it runs."""

    def wrapper(batches: Iterator) -> Iterator:
        # A tokenizer and its caches form a reference cycle, so only garbage collection frees them.
        gc.collect()
        release_freed_memory()
        yield from task(batches)
        release_freed_memory()

    return wrapper
