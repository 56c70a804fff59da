"""Memory that Python workers keep between tasks.

Workers live on after a task, and the allocators of C and Arrow keep what it
freed. Beside the executor's own heap that can exceed the memory of its container.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa


def released(result):
    """``result``, after freed memory went back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
    return result
