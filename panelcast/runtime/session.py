"""Spark session creation and configuration for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STREAMING_DEFAULTS = {
    # Let AQE coalesce the partitions of a small cached batch, as it does for any other result.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Without this cap, listing a folder of many small exports launches one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # In local mode, tasks also run in the driver heap. Under spark-submit the heap is already sized.
    "spark.driver.memory": "6g",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Arbitrarily late rows are accepted, so state never expires. Keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    **STREAMING_DEFAULTS,
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to `spark-submit` is used."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session with the database and settings of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    settings = spark.conf.getAll | {
        name: str(value) for name, value in overrides.items()
    }
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    if (
        database := spark.catalog.currentDatabase()
    ) != session.catalog.currentDatabase():
        session.catalog.setCurrentDatabase(database)
    return session


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it when the context exits."""
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)
