"""Reading and storing document tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import job_folder
from cardwatch.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to the shared work folder and read back, so that it is never computed again."""
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def shards_for(size: float, per_shard: float, least: int = 64) -> int:
    """How many shards keep each near `per_shard`; never so few that a cluster would idle."""
    return max(least, math.ceil(size / per_shard))


def free_name(df: DataFrame) -> str:
    """A column name that `df` doesn't have: longer than all of its names."""
    return "_" * (1 + max(map(len, df.columns), default=0))
