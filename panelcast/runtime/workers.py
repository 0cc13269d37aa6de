"""Python worker warm-up for the many short tasks of an iterative fit."""

import gc
from functools import cache

import numpy as np

# glibc malloc reuses freed blocks up to the largest size it has seen, provided that size is under 32 MB.
_REUSED_BYTES = 30 * 2**20


@cache
def settle_worker() -> None:
    """Warm up this worker to avoid two fixed per-task overheads. Calls after the first are no-ops.

    Freezing the GC stops the collection after each task from traversing everything that NumPy, pandas and Arrow have
    loaded. Freeing one large block raises malloc's mmap threshold, so the memory of intermediate arrays is reused
    instead of being returned to the OS and mapped again.
    """
    np.empty(_REUSED_BYTES, np.uint8)
    gc.collect()
    gc.freeze()
