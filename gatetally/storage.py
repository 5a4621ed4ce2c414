"""Shared scratch space and filesystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from gatetally.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{_get_shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the block exits."""
    folder = new_scratch_path(spark, label)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to a new shared directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics. The directory is created under ``parent_dir`` if given. Otherwise it is created in
    the scratch space and deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else new_scratch_path(spark, "rows")
    )
    rows.write.parquet(folder)
    if not parent_dir:
        fs, path = _get_fs_and_path(spark, folder)
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit.

    The lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    # Without this setting, a cached aggregate keeps every shuffle partition and writes one file for each.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_atomically(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` to a new Parquet directory atomically, by staging the output and renaming it."""
    staging_dir = f"{folder.rpartition('/')[0]}/_pending/{uuid.uuid4().hex}"
    rows.write.parquet(staging_dir, partitionBy=list(partition_by))
    rename(rows.sparkSession, staging_dir, folder)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder`` that are not hidden from Spark, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
    children = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(children).mkString("\n")
    )
    names = (child.rpartition("/")[2] for child in listing.splitlines())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, creating the target's parents if needed. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def _get_jvm_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="gatetally-", ignore_cleanup_errors=True)
