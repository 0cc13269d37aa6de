"""Tests for network training passes, with reweighted least squares on the full matrix as the reference."""

import gc
from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from panelcast.learners import blocks


def test_workers_exclude_library_objects_from_garbage_collection(spark):
    df = spark.range(40, numPartitions=4).selectExpr("DATE '2026-01-01' AS month", "id")
    with blocks.CachedBlocks.pack(df, ["id"]) as cached_blocks:
        gc_frozen_counts = cached_blocks.total(
            lambda _: {"n": int(gc.get_freeze_count() > len(gc.get_objects()))}
        )
    assert gc_frozen_counts == {"n": 4}
