"""The transaction export as a headered CSV file.

The export's first header field is the unnamed index column: blank, or
`Unnamed: 0` as pandas writes it. Reading applies the declared schema by
position, so either header form gives an `id` column, and by default nothing is inferred:
`zip` stays an integer and 19-digit card numbers stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwatch.operators.cleaning import normalize_columns
from cardwatch.schema import CARD_TXNS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_transactions_csv(spark: SparkSession, path: str, schema: StructType | None = CARD_TXNS) -> DataFrame:
    """Read a transaction export with a declared schema (by default `card_txns`), columns in export order.

    The header line is skipped, not matched by name (`enforceSchema`), so a blank
    or `Unnamed: 0` first field both become `id`. Malformed lines fail the read.
    With `schema=None` the types are inferred instead, which costs an extra pass
    over the file, and the index column is renamed to `id` from its header name.
    """
    reader = spark.read.option("mode", "FAILFAST")
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    if schema is None:
        return normalize_columns(reader.option("inferSchema", "true").csv(path))
    return reader.schema(schema).option("enforceSchema", "true").csv(path)


def write_transactions_csv(df: DataFrame, path: str, index_header: str = "") -> None:
    """Write transactions as a headered CSV export in the layout `read_transactions_csv` reads.

    `index_header` names the first column in the header line (blank by default).
    """
    out = df.select(*CARD_TXNS.fieldNames()).withColumnRenamed("id", index_header)
    writer = out.write
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
