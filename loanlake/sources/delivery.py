"""Raw deliveries: headed CSV text, or the same text already landed as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# How deliveries are quoted: `"` quotes a field and a doubled `""` escapes it.
# A file whose header differs from the schema fails the read instead of filling wrong columns.
CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
}

#: Holds the raw text of a record whose number of fields differs from the header's.
RAW_RECORD = "_raw_record"


def read_delivery(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "csv",
    multiline: bool = False,
    infer_types: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Read a delivery with every field as text.

    ``path`` may be a file, a folder of part files or a glob, so a large
    delivery split into many files is read in parallel (one gzip file is one
    task, whatever its size).  ``multiline`` allows quoted line breaks.
    All files of a CSV delivery must have the same header, in the same order.
    ``infer_types`` reads all data once more to guess column types; it is meant
    for exploration, never for ingestion.  ``partitions`` deals the rows out to
    so many tasks, for a delivery that comes as one large gzip file.
    """
    if fmt != "csv":
        raw = spark.read.format(fmt).load(path)
        return raw.repartition(partitions) if partitions else raw
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if infer_types:
        reader = reader.option("inferSchema", "true")
    raw = reader.csv(path)
    return raw.repartition(partitions) if partitions else raw


def read_checked_delivery(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a CSV delivery with the raw text of every record that doesn't fit the header.

    Adds ``RAW_RECORD``, null for sound records.  Quoted values may hold line breaks, so a
    file is one task; deliver a large extract as many files.
    """
    header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").option("columnNameOfCorruptRecord", RAW_RECORD)
    return reader.schema(text_schema([*header, RAW_RECORD])).csv(path)


def text_schema(names: list[str]) -> StructType:
    """All-text schema for a delivery, as streams need one declared up front."""
    return StructType([StructField(n, StringType(), True) for n in names])


def read_delivery_stream(
    spark: SparkSession,
    folder: str,
    columns: list[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read CSV files arriving in ``folder`` as a stream of text rows.

    ``columns`` is the delivered header; the CSV reader binds a schema by
    position, so it must list every delivered column in file order; a file
    with another header fails the stream.
    """
    reader = spark.readStream.options(**CSV_READ_OPTIONS).schema(text_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)
