"""Hadoop file system utilities and idempotent writes.

Existing output is never overwritten. Data is written to a hidden staging folder and committed by rename,
so readers never see partial output and a failed run leaves earlier output intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

# Prefixes of numbered folders: a version is a full table snapshot, while segments must be merged on read.
VERSION_PREFIX = "version-"
SEGMENT_PREFIX = "piece-"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and its reader or writer options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def recursive(self) -> FileFormat:
        return FileFormat(self.name, {**self.options, "recursiveFileLookup": "true"})


PARQUET = FileFormat("parquet")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, to match the file paths Spark reports."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename ``path``. Return True on success, or False if another process has already moved it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        if fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
            return True
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
    if fs.exists(hadoop_path):
        raise OSError(f"Cannot rename {path} to {new_path}")
    return False


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Callers must only pass folders that they wrote in the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def escape_path_name(name: str) -> str:
    """Percent-encode ``name`` for use in a folder name, preventing path traversal such as ``../x``."""
    return quote(name, safe="")


def partition_path(parent: str, column: str, value: str) -> str:
    """Return the ``column=value`` partition path under ``parent``."""
    return f"{parent}/{column}={escape_path_name(value)}"


def _staging_folder(parent: str) -> str:
    """Return a unique staging path under ``parent``. The leading underscore hides it from Spark's readers."""
    return f"{parent}/_staging-{uuid.uuid4().hex}"


def _commit_staged(spark: SparkSession, staged_path: str, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staged_path)[1], hadoop_path
    ):
        raise OSError(f"Cannot publish {staged_path} as {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    staged_path = _staging_folder(path.rpartition("/")[0])
    fs, hadoop_path = _get_fs_and_path(spark, staged_path)
    output_stream = fs.create(hadoop_path)
    try:
        output_stream.write(text.encode())
    finally:
        output_stream.close()
    _commit_staged(spark, staged_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the content of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    input_stream = fs.open(hadoop_path)
    try:
        return input_stream.readAllBytes().decode()
    finally:
        input_stream.close()


def write_once(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> bool:
    """Write ``df`` to ``folder/name`` unless that path already exists. Return whether this call wrote it.

    This keeps a replayed micro-batch from duplicating or replacing data that a consumer may have already read.
    """
    spark = df.sparkSession
    if exists(spark, f"{folder}/{name}"):
        return False
    staged_path = _staging_folder(folder)
    df.write.parquet(staged_path, partitionBy=list(partition_by))
    _commit_staged(spark, staged_path, f"{folder}/{name}")
    return True


def append_once(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: FileFormat = PARQUET,
    when_staged: Callable[[str], None] = lambda staged_path: None,
) -> None:
    """Append to a log like ``write_once``, skipping empty input. ``when_staged`` gets the staged path before commit."""
    spark = df.sparkSession
    staged_path = _staging_folder(folder)
    if exists(spark, f"{folder}/{name}"):
        return
    # A partition folder is only created if it has rows, which avoids a separate pass to check for empty input.
    writer = df.withColumn("filled", lit(1)).write.partitionBy("filled", *partition_by)
    writer.save(staged_path, file_format.name, **file_format.options)
    if exists(spark, f"{staged_path}/filled=1"):
        when_staged(f"{staged_path}/filled=1")
        _commit_staged(spark, f"{staged_path}/filled=1", f"{folder}/{name}")
    remove(spark, staged_path)


def write_partitions_once(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    name: str,
    when_staged: Callable[[str], None] = lambda staged_path: None,
) -> None:
    """Append like ``append_once`` to one ``partition_path`` per distinct value of ``columns``, in a single pass.

    Each partition is committed by a separate rename, so use low-cardinality columns such as channel or day.
    """
    spark = df.sparkSession
    staging_root = _staging_folder(folder)
    partition_key = concat_ws(
        "-", lit("x"), *(F.hex(col(column).cast("string")) for column in columns)
    )
    df.withColumn("to", partition_key).write.partitionBy("to").parquet(
        staged_path := f"{staging_root}/all"
    )
    when_staged(staged_path)
    for partition_name in list_names(spark, staged_path, "to="):
        destination = folder
        for column, hex_value in zip(
            columns, partition_name.split("-")[1:], strict=True
        ):
            destination = partition_path(
                destination, column, bytes.fromhex(hex_value).decode()
            )
        if not exists(spark, f"{destination}/{name}"):
            _commit_staged(
                spark, f"{staged_path}/{partition_name}", f"{destination}/{name}"
            )
    remove(spark, staging_root)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .filter("false")
    )


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet files under ``folders`` recursively. Return an empty DataFrame if no folders are given."""
    return (
        spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        if folders
        else empty_dataframe(spark, schema)
    )


def read_appended(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all committed data under ``folder``. Return an empty DataFrame if it does not exist yet."""
    return read_folders(spark, [folder] if exists(spark, folder) else [], schema)


def version_name(version: int, prefix: str = VERSION_PREFIX) -> str:
    return f"{prefix}{version:09d}"


def list_versions(
    spark: SparkSession, table_path: str, prefix: str = VERSION_PREFIX
) -> list[int]:
    """Return a table's version or segment numbers in ascending order."""
    return sorted(
        int(name.removeprefix(prefix)) for name in list_names(spark, table_path, prefix)
    )


def next_version(spark: SparkSession, table_path: str) -> str:
    return version_name(max(list_versions(spark, table_path), default=0) + 1)


def current_path(spark: SparkSession, table_path: str) -> str:
    """Return the path of the latest table version, or ``table_path`` itself if it is unversioned."""
    versions = list_versions(spark, table_path)
    return f"{table_path}/{version_name(versions[-1])}" if versions else table_path


def save_table(
    df: DataFrame, table_path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the table's next version, superseding the previous one, and read it back."""
    spark = df.sparkSession
    version = next_version(df.sparkSession, table_path)
    write_once(df, table_path, version, partition_by)
    return spark.read.schema(df.schema).parquet(f"{table_path}/{version}")


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest table version written by ``save_table``."""
    if list_versions(spark, table_path, SEGMENT_PREFIX):
        raise ValueError(
            f"{table_path} is a streaming job's table, whose pieces must be merged; use the job's result()."
        )
    return spark.read.parquet(current_path(spark, table_path))
