"""Tables from in-memory records, such as a single transaction to score."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_records(spark: SparkSession, records: Iterable | pd.DataFrame, schema: StructType) -> DataFrame:
    """A DataFrame of `records` (tuples, dicts or a pandas frame) with a declared schema.

    Values are checked against the schema, so a record of the wrong shape fails here.
    """
    if isinstance(records, pd.DataFrame):
        return spark.createDataFrame(records[schema.fieldNames()], schema)
    return spark.createDataFrame(list(records), schema, verifySchema=True)
