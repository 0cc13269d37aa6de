"""File utilities for any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Marker file that Spark writes to an output folder once all tasks have committed.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry directly inside `folder` matches the glob `pattern`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ()) > 0


def get_total_bytes(spark: SparkSession, path: str) -> int | None:
    """The size of a file or of everything in a folder, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside `folder`; none if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file of `df`, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    jvm = df.sparkSession.sparkContext._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark.sparkContext._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """The object in a small JSON file; an empty one if the file does not exist or was cut short."""
    try:
        return json.loads(read_text(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising OSError if `new_path` already exists or the rename fails."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_filesystem_and_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} cannot be renamed to {new_path}")


def create_session_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that is deleted on application exit and return its qualified path. It must not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder that is deleted when the context exits. It must not exist yet."""
    qualified_path = create_session_folder(spark, path)
    try:
        yield qualified_path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, qualified_path)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
