"""Publishing rows to a channel that the caller names by kind, place and options."""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE = "table"
NAME = re.compile(r"[\w-]+", re.ASCII)


@dataclass
class Channel:
    """Where messages go: a catalog table (`kind` "table"), or files of any format that Spark writes, such as parquet or json.

    `place` is the table's name or the files' folder; `options` go to Spark's writer and reader.
    """

    kind: str
    place: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, publication: str) -> None:
        """Add `messages` under the name `publication`, made of letters, digits, `-` and `_`.

        Publishing under that name again replaces them and no others, so a retry repeats nothing.
        """
        if not NAME.fullmatch(publication):
            raise ValueError(f"not a publication name: {publication!r}")
        if self.kind != TABLE:
            path = posixpath.join(self.place, f"publication={publication}")
            messages.write.format(self.kind).options(**self.options).mode("overwrite").save(path)
            return
        spark = messages.sparkSession
        if not spark.catalog.tableExists(self.place):
            named = messages.limit(0).withColumn("publication", F.lit(publication))
            named.write.options(**self.options).partitionBy("publication").saveAsTable(self.place)
        # names the partition, because insertInto() would replace all of them
        columns = [F.col(c) for c in spark.table(self.place).columns if c != "publication"]
        insert = f"INSERT OVERWRITE TABLE {self.place} PARTITION (publication = '{publication}') SELECT * FROM {{rows}}"
        spark.sql(insert, rows=messages.select(*columns))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All messages published so far."""
        if self.kind == TABLE:
            return spark.table(self.place).select(*schema.names)
        return spark.read.format(self.kind).options(**self.options).schema(schema).load(self.place).select(*schema.names)
