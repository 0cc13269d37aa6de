"""Partitioning of training rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.settings import PANEL_KEY
from panelcast.sources.schemas import COUNT_LAGS

# Cap the partition size to keep task retries cheap.
MAX_PARTITION_ROWS = 1_000_000

# Up to this count, partitions stay small for parallelism. Beyond it they grow, since each emits its own partial aggregates.
_SMALL_PARTITIONS = 16


def repartition_evenly(df: DataFrame, n_rows: int, rows_per_task: int) -> DataFrame:
    """Hash-partition `n_rows` employee-months evenly, targeting `rows_per_task` rows each up to `_SMALL_PARTITIONS` partitions.

    The layout depends only on the data, so a seeded learner samples the same rows on any cluster
    and on task retries. Rows with similar histories are sorted together, which speeds up tree fitting.
    """
    n_partitions = max(
        1,
        min(_SMALL_PARTITIONS, ceil(n_rows / rows_per_task)),
        ceil(n_rows / MAX_PARTITION_ROWS),
    )
    return df.repartition(n_partitions, *PANEL_KEY).sortWithinPartitions(
        expr(" + ".join(COUNT_LAGS)), *PANEL_KEY
    )
