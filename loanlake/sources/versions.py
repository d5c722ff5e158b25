"""Versioned tables: every version is a list of partition folders, published by one marker.

    <root>/write=<id>/<column>=<value>/part-*.parquet
    <root>/_versions/v000002

A write goes to a folder of its own and becomes readable when a marker names its
partition folders.  Versions share the folders of partitions that they don't change, so a
new version costs what it changes, restoring an older one costs nothing, and every version
stays readable.  Markers are created exclusively and never replaced: of two writers at
once only one gets a number, and a reader sees a version whole or not at all.  Folders that
no marker names are left by interrupted writes; readers never look at them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlake import schema

MARKERS = "_versions"


@dataclass(frozen=True)
class Version:
    """A published version; ``batch_id`` names the run or delivery that made it."""

    number: int
    folders: tuple[str, ...]
    batch_id: str | None = None

    def without(self, values: Iterable[str]) -> list[str]:
        """The folders of partitions other than ``values``."""
        left_out = set(values)
        return [f for f in self.folders if unquote(f.rsplit("=", 1)[1]) not in left_out]


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _numbers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all markers, the highest first."""
    fs, markers = _folder(spark, f"{root}/{MARKERS}")
    if not fs.exists(markers):
        return []
    names = [str(status.getPath().getName()) for status in fs.listStatus(markers)]
    return sorted((int(name[1:]) for name in names if name.startswith("v")), reverse=True)


def find(spark: SparkSession, root: str, number: int) -> Version | None:
    """A version by its number; None where its marker is missing or was never finished."""
    fs, marker = _folder(spark, f"{root}/{MARKERS}/v{number:06d}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    try:
        found = json.loads(text)
    except json.JSONDecodeError:
        return None
    return Version(found["number"], tuple(found["folders"]), found["batch_id"])


def latest(spark: SparkSession, root: str, before: int | None = None) -> Version | None:
    """The latest version, or the latest with a number below ``before``."""
    for number in _numbers(spark, root):
        if before is None or number < before:
            version = find(spark, root, number)
            if version:
                return version
    return None


def publish(spark: SparkSession, root: str, folders: Iterable[str], batch_id: str | None = None) -> Version:
    """Publish partition folders that are completely written as the next version."""
    version = Version(max(_numbers(spark, root), default=0) + 1, tuple(folders), batch_id)
    fs, marker = _folder(spark, f"{root}/{MARKERS}/v{version.number:06d}")
    stream = fs.create(marker, False)
    stream.write(json.dumps(asdict(version)).encode())
    stream.close()
    return version


def write(
    df: DataFrame,
    root: str,
    partition_by: str = schema.PARTITION_COLUMN,
    kept: Iterable[str] = (),
    batch_id: str | None = None,
    fmt: str = "parquet",
) -> Version:
    """Write ``df`` and publish it together with the ``kept`` folders of earlier versions."""
    spark = df.sparkSession
    attempt = f"write={uuid.uuid4().hex}"
    df.write.format(fmt).partitionBy(partition_by).save(f"{root}/{attempt}")
    fs, folder = _folder(spark, f"{root}/{attempt}")
    names = [str(status.getPath().getName()) for status in fs.listStatus(folder)]
    written = [f"{attempt}/{name}" for name in sorted(names) if name.startswith(f"{partition_by}=")]
    return publish(spark, root, [*kept, *written], batch_id)


def restore(spark: SparkSession, root: str, number: int, batch_id: str | None = None) -> Version:
    """Publish an earlier version again as the next one, without writing any data."""
    earlier = find(spark, root, number)
    if earlier is None:
        raise ValueError(f"{root} has no version {number}")
    return publish(spark, root, earlier.folders, batch_id)


def read(spark: SparkSession, root: str, version: Version, table_schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of a version; filters on the partition column prune its folders."""
    if not version.folders:
        return spark.createDataFrame([], table_schema)
    reader = spark.read.format(fmt).schema(table_schema).option("basePath", root)
    return reader.load([f"{root}/{folder}" for folder in version.folders]).select(*table_schema.fieldNames())
