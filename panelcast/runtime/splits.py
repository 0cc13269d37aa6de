"""Per-table sizing of input splits and shuffle partitions.

Spark sizes a table's splits using the settings of the session that read it. A table that needs a different split size
is read in a separate session and shared through a global temp view, so the caller's settings and other tables are
unaffected.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.runtime import files
from panelcast.runtime.session import clone_session

# A swipe takes about 10 bytes in Parquet but over 200 during a sort or aggregation, so Spark's default 128 MB split
# would need gigabytes of memory per task.
MAX_SPLIT_BYTES = 8 * 2**20

# Shuffled swipes also expand tenfold in memory, and Spark would coalesce up to 64 MB of them into one partition.
SHUFFLE_PARTITION_BYTES = 16 * 2**20

# A split of swipes produces up to four times its size in shuffle data.
_PARTITIONS_PER_SPLIT = 2

# The default open cost adds 4 MB to each file's size, so each task would read only a few small files.
_FILE_OPEN_COST_BYTES = 32 * 2**10

# Reads a table or a file stream in the given session.
Reader = Callable[[SparkSession], DataFrame]

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_WHOLE_FILE_SPLIT_BYTES = 2**40


def read_with_small_splits(
    spark: SparkSession, reader: Reader, path: str | None = None
) -> DataFrame:
    """Read a table in splits of at most `MAX_SPLIT_BYTES`, or one Parquet row group if that is larger.

    If the data at `path` fits in one split per core, it is read with the session's own settings.
    """
    if (
        path
        and (files.get_total_bytes(spark, path) or 0)
        <= MAX_SPLIT_BYTES * spark.sparkContext.defaultParallelism
    ):
        return reader(spark)
    return _read_with_split_size(
        spark,
        reader,
        min(_get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY), MAX_SPLIT_BYTES),
        _FILE_OPEN_COST_BYTES,
    )


def with_bounded_shuffle_partitions(df: DataFrame) -> DataFrame:
    """Bound the size of downstream shuffle partitions for a stored table that was read in small splits.

    Spark sizes shuffles per session, so the result belongs to a clone of the caller's session. A table with at most
    one split per core is returned unchanged.
    """
    spark = df.sparkSession
    n_splits = df.select().rdd.getNumPartitions()
    if n_splits <= spark.sparkContext.defaultParallelism:
        return df
    overrides = {
        _SHUFFLE_PARTITIONS_KEY: max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            _PARTITIONS_PER_SPLIT * n_splits,
        ),
        _ADVISORY_PARTITION_SIZE_KEY: min(
            _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY),
            SHUFFLE_PARTITION_BYTES,
        ),
        _CACHED_PLAN_PARTITIONING_KEY: "true",
    }
    return _transfer_to_session(df, clone_session(spark, overrides))


def read_one_split_per_file(spark: SparkSession, reader: Reader) -> DataFrame:
    """Read a table with one split per file, which restores the partitions it was written from."""
    return _read_with_split_size(
        spark, reader, _WHOLE_FILE_SPLIT_BYTES, _WHOLE_FILE_SPLIT_BYTES
    )


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(conf_key)
    )


def _read_with_split_size(
    spark: SparkSession, reader: Reader, split_bytes: int, open_cost_bytes: int
) -> DataFrame:
    session = clone_session(
        spark,
        {_MAX_PARTITION_BYTES_KEY: split_bytes, _FILE_OPEN_COST_KEY: open_cost_bytes},
    )
    return _transfer_to_session(reader(session), spark)


def _transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"panelcast_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
