"""Row selection and de-duplication of the transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.features import clean_amount
from cardwatch.schema import TRANSACTION_COLUMNS

REQUIRED_FIELDS = ["trans_date_trans_time", "cc_num", "merchant", "amt", "trans_num"]

# Cardholder text columns the trainer casts to strings.
TEXT_COLUMNS = ["first", "last", "gender", "street", "city", "state"]

# Names an export may give its unnamed index column.
INDEX_COLUMN_NAMES = ["Unnamed: 0", "_c0", "", "Id", "id"]


def cast_columns(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast columns to the given types (by default the cardholder text columns to string)."""
    types = types or {c: "string" for c in TEXT_COLUMNS}
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def normalize_columns(df: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Name the export's index column `id` (whatever header it had) and drop helper columns."""
    index = next((c for c in INDEX_COLUMN_NAMES if c in df.columns), None)
    out = df.withColumnRenamed(index, "id") if index not in (None, "id") else df
    return out.drop(*drop)


def filter_fraud(df: DataFrame) -> DataFrame:
    """Rows labelled as fraud, unchanged; repeated lines stay repeated."""
    return df.where(F.col("is_fraud") == 1)


def clean_transactions(df: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows lacking a required field (or with a NaN amount); keep the highest `id` per `trans_num`.

    A later correction replaces an earlier line and an exact repeat counts once.
    The latest row per key is a `max_by` aggregation, which combines map-side,
    instead of a window that would sort every row of a key in one task.
    """
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    usable = df.where(present & clean_amount(F.col("amt")).isNotNull())
    others = [c for c in TRANSACTION_COLUMNS if c != "trans_num"]
    latest = usable.groupBy("trans_num").agg(
        F.max_by(F.struct(*others), F.col("id")).alias("row")
    )
    return latest.select(*[F.col(f"row.{c}") if c != "trans_num" else F.col("trans_num") for c in TRANSACTION_COLUMNS])


def duplicate_transactions(df: DataFrame) -> DataFrame:
    """Keys found on two or more lines, with copy counts, id range, versions and whether the amount changed.

    A version is a distinct combination of all columns except `id`. Distinct
    structs compare null equal to null and NaN equal to NaN, and a null amount
    and a NaN amount each count as a value of their own.
    """
    others = [c for c in TRANSACTION_COLUMNS if c != "id"]
    grouped = df.groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("distinct_versions"),
        F.count_distinct(F.struct(F.col("amt"))).alias("_amounts"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "trans_num", "copies", "first_id", "last_id", "distinct_versions",
        (F.col("_amounts") > 1).alias("amount_changed"),
    )
