"""Versioned result tables stored as immutable Parquet folders.

Every write creates a new, numbered folder under the table path, which becomes visible once it is
committed. A job that fails midway therefore cannot corrupt the table, a job may read the table it
is overwriting, and nothing is deleted. Each table supports only one writer at a time.

The commit marker is Spark's ``_SUCCESS`` file. For a version that replaces only part of its table,
it is a manifest of the table's current folders, so readers never inspect older versions. Appended
versions also have a manifest, as an optimization: without one, readers check every version.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from enum import StrEnum
from posixpath import basename, dirname

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

Schema = StructType | str

_ANY_VERSION = "*_version=*"
_MANIFEST = "_MANIFEST"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteMode(StrEnum):
    """How a new version updates its table. Version folders are named ``<value>=<number>``."""

    REPLACE = "table_version"
    REPLACE_PARTITIONS = "partition_version"
    REPLACE_FOLDERS = "fragment_version"
    APPEND = "appended_version"

    @property
    def mark(self) -> str:
        """The name of the marker file that indicates a committed version."""
        return (
            "_SUCCESS" if self in (WriteMode.REPLACE, WriteMode.APPEND) else _MANIFEST
        )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers match the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _iter_paths_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """List a folder once and lazily fetch the matching paths from the JVM, in descending order."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    matches = file_system.globStatus(glob_path) or []
    return (match.getPath().toString() for match in reversed(matches))


def _parse_version(version: str) -> tuple[WriteMode, int]:
    mode, number = basename(version).split("=")
    return WriteMode(mode), int(number)


def has_mark(spark: SparkSession, version: str, mark: str) -> bool:
    """Return whether the version folder contains the given marker file."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{version}/{mark}")
    return file_system.exists(marker_path)


def write_marker(spark: SparkSession, version: str, mark: str) -> None:
    """Create an empty marker file in a version folder. Readers skip names starting with ``_``."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{version}/{mark}")
    file_system.createNewFile(marker_path)


def _iter_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    for version in _iter_paths_descending(spark, path, _ANY_VERSION):
        if has_mark(spark, version, _parse_version(version)[0].mark):
            yield version


def list_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the folders of the table's committed versions, oldest first."""
    return sorted(_iter_committed_versions(spark, path))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest committed version, or ``None`` if there is none."""
    return next(_iter_committed_versions(spark, path), None)


def next_version(
    spark: SparkSession, path: str, mode: WriteMode = WriteMode.REPLACE
) -> str:
    """Return the path for a new version, numbered after all existing ones, committed or not."""
    last_started = next(_iter_paths_descending(spark, path, _ANY_VERSION), None)
    table_mode, number = _parse_version(last_started) if last_started else (mode, 0)
    if table_mode != mode:
        raise ValueError(f"the table at {path} is written in mode {table_mode.name}")
    return f"{path}/{mode}={number + 1:09d}"


def list_partitions(spark: SparkSession, version: str) -> set[str]:
    """The names, such as ``week_start=2024-03-04``, of the partitions in one version's folder."""
    return {
        basename(folder) for folder in _iter_paths_descending(spark, version, "*=*")
    }


def collect_partition_names(df: DataFrame, column: str) -> set[str]:
    """Return the partition names produced by partitioning ``df`` by a date or integer column."""
    values = df.select(F.col(column).cast("string")).distinct().collect()
    return {f"{column}={value or _NULL_PARTITION}" for (value,) in values}


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def _read_manifest(spark: SparkSession, version: str | None) -> list[str]:
    if version is None:
        return []
    file_system, manifest_path = _resolve_hadoop_path(spark, f"{version}/{_MANIFEST}")
    with closing(file_system.open(manifest_path)) as stream:
        return json.loads(stream.readAllBytes())


def _write_manifest(spark: SparkSession, version: str, entries: list[str]) -> None:
    file_system, manifest_path = _resolve_hadoop_path(spark, f"{version}/{_MANIFEST}")
    temp_path = manifest_path.suffix(".draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(json.dumps(sorted(entries), indent=0).encode())
    if not file_system.rename(temp_path, manifest_path):
        raise OSError(f"could not mark {version} as complete")


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folders in the table's current snapshot, oldest first, for other tools to read."""
    latest = latest_version(spark, path)
    if latest is None:
        return []
    mode, _ = _parse_version(latest)
    if mode == WriteMode.REPLACE:
        return [latest]
    if mode == WriteMode.APPEND and not has_mark(spark, latest, _MANIFEST):
        return list_versions(spark, path)
    return [f"{dirname(latest)}/{entry}" for entry in _read_manifest(spark, latest)]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folders replaced by newer versions, which a retention policy can expire."""
    folders = list_versions(spark, path)
    if folders and _parse_version(folders[-1])[0] == WriteMode.REPLACE_PARTITIONS:
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in list_partitions(spark, folder)
        ]
    return sorted(set(folders) - set(current_folders(spark, path)))


def save_result(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: WriteMode = WriteMode.REPLACE,
    replaced_folders: Collection[str] = (),
) -> str:
    """Write a new version of the table at ``path`` and return its folder.

    In ``REPLACE_FOLDERS`` mode, it supersedes any current folders listed in ``replaced_folders``.
    """
    if mode == WriteMode.REPLACE_PARTITIONS and partition_by is None:
        raise ValueError("replacing partitions takes a column to partition by")
    spark = df.sparkSession
    folder = next_version(spark, path, mode)
    existing_folders = current_folders(spark, path) if mode == WriteMode.APPEND else []
    if partition_by is not None:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        df = df.hint("rebalance", partition_by)
    df.write.options(**MARK_SUCCESS).parquet(folder, partitionBy=partition_by)
    if mode == WriteMode.APPEND:
        _write_manifest(
            spark,
            folder,
            [basename(version) for version in (*existing_folders, folder)],
        )
    elif mode.mark == _MANIFEST:
        added, removed = [basename(folder)], set(map(basename, replaced_folders))
        if mode == WriteMode.REPLACE_PARTITIONS:
            removed = list_partitions(spark, folder)
            added = [f"{basename(folder)}/{name}" for name in removed]
        previous = _read_manifest(spark, latest_version(spark, path))
        _write_manifest(
            spark,
            folder,
            [entry for entry in previous if basename(entry) not in removed] + added,
        )
    return folder


def read_folders(
    spark: SparkSession, path: str, folders: Collection[str], schema: Schema
) -> DataFrame:
    """Read the given folders of the table at ``path``."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not folders:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
        ]
        return spark.range(0).select(*columns)
    df = (
        spark.read.schema(struct_type)
        .option("basePath", path)
        .parquet(*map(literal_path, folders))
    )
    return df.select(*struct_type.names)


def read_result(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read the table's current snapshot. If a schema is given, a missing table reads as empty."""
    folders = current_folders(spark, path)
    if schema is not None:
        return read_folders(spark, path, folders, schema)
    if not folders:
        raise FileNotFoundError(f"no complete result is stored at {path}")
    return (
        spark.read.option("basePath", path)
        .parquet(*map(literal_path, folders))
        .drop(*WriteMode)
    )


def read_partitions(
    spark: SparkSession, path: str, schema: Schema, names: Collection[str]
) -> DataFrame:
    """Read the named partitions of a multi-version table without listing files in the others."""
    folders = current_folders(spark, path)
    if folders and basename(folders[0]).startswith(tuple(WriteMode)):
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in list_partitions(spark, folder)
        ]
    return read_folders(
        spark, path, [folder for folder in folders if basename(folder) in names], schema
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the stored table with ``df`` and read the new version back."""
    return df.sparkSession.read.schema(df.schema).parquet(
        literal_path(save_result(df, path))
    )


def publish_all(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Publish each table to ``<folder>/<name>``, concurrently to keep the cluster busy.

    A table that triggers Spark jobs while being built can be passed as a callable that builds it.
    """

    def build_and_publish(name: str) -> DataFrame:
        table = tables[name]
        return publish(table() if callable(table) else table, f"{folder}/{name}")

    with ThreadPoolExecutor(len(tables)) as pool:
        # Each thread gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(build_and_publish), name)
            for name in tables
        ]
        return {name: future.result() for name, future in zip(tables, futures)}
