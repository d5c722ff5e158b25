"""Partitioned loan tables: replace, read back and scan chosen years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlake import schema
from loanlake.sources import versions


def check_replaceable(spark: SparkSession, path: str, partition_by: str | None = None) -> None:
    """Refuse to replace a folder that holds anything but a table's own files.

    A table folder holds part files, hidden or underscore files (commit
    markers, checksums, logs) and, when partitioned, ``<column>=<value>``
    folders.  Anything else means the path is not this table, and replacing
    it would delete unrelated data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return
    if not fs.getFileStatus(hadoop_path).isDirectory():
        raise ValueError(f"refusing to replace {path}: it is a file, not a table folder")
    for status in fs.listStatus(hadoop_path):
        name = str(status.getPath().getName())
        own = name.startswith(("_", ".", "part-")) or (
            partition_by is not None and status.isDirectory() and name.startswith(f"{partition_by}=")
        )
        if not own:
            raise ValueError(f"refusing to replace {path}: it holds {name}, which is not part of a table")


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace an unpartitioned table folder with ``df``."""
    check_replaceable(df.sparkSession, path)
    df.write.format(fmt).mode("overwrite").save(path)


def replace_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Replace a partitioned table folder with ``df``, whatever overwrite mode the session has set."""
    check_replaceable(df.sparkSession, path, partition_by[0])
    df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).save(path)


def balanced(df: DataFrame, partition_by: str = schema.PARTITION_COLUMN) -> DataFrame:
    """Gather each partition value's rows into evenly sized tasks before a write.

    Without it every write task opens one file per year.  Adaptive execution
    splits large years and joins small ones.  Observe row counts after this
    shuffle, so that a retried task is counted once.
    """
    return df.hint("rebalance", partition_by)


def write_batch(df: DataFrame, path: str, partition_by: tuple[str, ...] = (schema.PARTITION_COLUMN, "_batch_id")) -> None:
    """Write one batch into a table partitioned by batch, replacing only that batch's partitions.

    A rerun, after an interrupted write too, leaves exactly the batch's rows.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything but hidden and underscore entries."""
    fs, folder = _folder(spark, path)
    if not fs.exists(folder):
        return False
    return any(not str(s.getPath().getName()).startswith(("_", ".")) for s in fs.listStatus(folder))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The latest published folder of a table that is replaced whole each time, if any."""
    fs, marks = _folder(spark, f"{table_root}/_published")
    if not fs.exists(marks):
        return None
    names = [str(st.getPath().getName()) for st in fs.listStatus(marks)]
    return max((n for n in names if n.startswith("v")), default=None)


def publish_version(spark: SparkSession, table_root: str, version: str) -> None:
    """Add the marker of a folder whose data is written."""
    fs, mark = _folder(spark, f"{table_root}/_published/{version}")
    fs.create(mark, False).close()


def write_partitioned(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: str = schema.PARTITION_COLUMN,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` partitioned by ``partition_by``; see ``balanced`` for even file sizes.

    ``overwrite`` replaces the whole location, so partitions absent from
    ``df`` disappear (a folder holding anything but the table's own files is
    refused); ``append`` adds files and partitions.  ``fmt`` may name any table
    format the session has, such as ``delta`` where its package is installed.
    """
    if mode == "overwrite":
        replace_partitioned(df, path, (partition_by,), fmt)
    else:
        df.write.format(fmt).mode(mode).partitionBy(partition_by).save(path)


def read_partitioned(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    years: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a year-partitioned table with its declared schema.

    The declared schema keeps ``issue_year`` as text even when every
    partition value is digits.  Filtering on ``years`` prunes partitions,
    so unchosen years are never listed past their folder names.
    """
    reader = spark.read.format(fmt)
    if fmt != "delta":
        # Delta keeps its schema in its log and refuses one given at read time.
        reader = reader.schema(table_schema)
    df = reader.load(path).select(*table_schema.fieldNames())
    if years is not None:
        df = df.where(F.col(schema.PARTITION_COLUMN).isin(list(years)))
    return df


def read_bronze(spark: SparkSession, path: str, years: list[str] | None = None) -> DataFrame:
    """The bronze table, optionally only the chosen ``issue_year`` partitions."""
    return read_partitioned(spark, path, schema.BRONZE_SCHEMA, years)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet", version: int | None = None) -> DataFrame:
    """The silver table: its latest published version, or an earlier one by number.

    Where no version is published, the folder itself is the table.
    """
    found = versions.latest(spark, path) if version is None else versions.find(spark, path, version)
    if found:
        return versions.read(spark, path, found, schema.SILVER_SCHEMA, fmt)
    if version is not None:
        raise ValueError(f"{path} has no version {version}")
    return read_partitioned(spark, path, schema.SILVER_SCHEMA, fmt=fmt)
