"""Readers and writers for the library's tables (Parquet by default, CSV with a header on request)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrank.sources.schema import SCHEMAS

# CSV options that keep text exactly: RFC 4180 quoting (a quote is doubled), no
# trimming on write, line breaks inside quoted cells, the empty string as a
# quoted empty field and NULL as the marker \N. A cell whose own text is \N, with
# any number of backslashes, gets one more on writing and loses it on reading.
NULL_MARKER = "\\N"
# A file with line breaks inside cells is read by one task, so none grows beyond this many rows.
CSV_FILE_ROWS = 200_000
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` on the session's file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Directory and file-name filter from which a file stream reads table ``name`` of ``folder``.

    A table stored as a directory of files is streamed as it is; a table
    stored as one file is streamed from its folder, filtered to that file.
    """
    path = table_path(folder, name)
    if is_directory(spark, path):
        return path, None
    return folder.rstrip("/"), f"{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``), with its declared schema when known."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(folder, name))
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.names)


def _change_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    changed = {f.name: F.regexp_replace(f"`{f.name}`", pattern, replacement) for f in df.schema if isinstance(f.dataType, T.StringType)}
    return df.withColumns(changed)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Put ``df`` in place of ``path`` as Parquet (default) or header CSV.

    The new table is written beside the old one, which stays readable until the new one is complete. It is not
    deleted then but renamed to ``<path>.replaced-...``, for the caller to remove.
    """
    if fmt == "csv":
        df = _change_text(df, r"^(\\+N)\z", r"\\$1")
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex[:12]
    fresh = f"{path}.writing-{run}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(fresh)
    else:
        writer.format(fmt).save(fresh)
    if is_directory(spark, path):
        move(spark, path, f"{path}.replaced-{run}")
    move(spark, fresh, path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV written by :func:`write_table` back with a declared schema."""
    return _change_text(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path), r"^\\(\\+N)\z", "$1")


def csv_round_trip(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as header CSV to ``path`` and read it back with ``schema`` (``df``'s own by default)."""
    write_table(df, path, fmt="csv")
    return read_csv_table(df.sparkSession, path, schema or df.schema)
