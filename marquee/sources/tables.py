"""Stored Parquet tables, one folder or file per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``, with an explicit schema if one is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet; ``overwrite`` replaces the previous version as a whole."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark: SparkSession, path: str, ddl: str | StructType) -> None:
    """Create an empty Parquet table with the given schema unless one exists."""
    from pyspark.sql.utils import AnalysisException

    try:
        spark.read.parquet(path).limit(0).collect()
    except AnalysisException:
        spark.createDataFrame([], ddl).write.mode("ignore").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath))


def stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and options for a streaming file source over ``path``.

    File stream sources watch folders; a table stored as a single file is
    watched through its folder with a file-name filter.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), {"pathGlobFilter": hpath.getName()}
    return path, {}


def scan_table(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """Stored documents, optionally only some fields (pruned at the Parquet scan)."""
    df = spark.read.parquet(path)
    return df.select(*fields) if fields else df
