"""Reading the stored tables, as batches or as streams, with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwatch.schema import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside `folder` (a Parquet file or a folder of part files)."""
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch scan of a stored Parquet table with its declared schema."""
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def _is_single_file(spark: SparkSession, path: str, schema: StructType) -> bool:
    # with a schema given, a folder may still be empty
    files = spark.read.schema(schema).parquet(path).inputFiles()
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf)


def read_stream(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Incremental Parquet scan of `path` as a stream.

    A folder is watched for new files. A single Parquet file is read through its
    parent folder with a file-name filter, because the file source watches folders.
    Options such as `maxFilesPerTrigger` pass through.
    """
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    if _is_single_file(spark, path, schema):
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str, **options: str) -> DataFrame:
    """Stream over stored table `name` in `folder`."""
    return read_stream(spark, table_path(folder, name), TABLES[name], **options)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin a batch over the default parallelism when its scan yields fewer tasks.

    For CPU-heavy per-row work (JSON parsing, base64 decoding) on inputs stored as
    a few large row groups. A scan that already has enough tasks, and every
    stream, is returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
