"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is written once and read back. This truncates its lineage, makes it resilient to
executor loss and lets each reader prune columns.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from panelcast.functions.expressions import to_aliased_columns
from panelcast.runtime import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Eagerly writes a DataFrame and returns the stored table.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return files.create_session_folder(spark, _new_scratch_path(spark, label))


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a shared checkpoint folder so that MLlib can truncate lineage, unless one is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to a scratch folder and return the stored table."""
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    )


def materialize_with_metrics(
    rows: DataFrame, materializer: Materializer, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Materialize `rows` and observe `metrics` during the write, avoiding a second scan.

    Spark counts only one attempt of each write task, so the metrics are exact even if executors are lost.
    """
    observation = Observation()
    return (
        materializer(rows.observe(observation, *to_aliased_columns(**metrics))),
        observation,
    )


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create an empty shared folder that is deleted when the context exits."""
    return files.temporary_folder(spark, _new_scratch_path(spark, label))


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted when the context exits."""
    with temporary_folder(spark, label) as folder:
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist it when the context exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{get_shared_root(spark)}/panelcast-{label}-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
