"""Small tables that one micro-batch of a ``foreachBatch`` query leaves for the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Carried:
    """A table below ``path`` that every micro-batch replaces.

    Even and odd batches take turns with two folders.  A batch that runs again,
    after a failure or a restart, therefore still finds what the batch before
    it left, and writes its own part anew.
    """

    path: str
    schema: str | StructType

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What batch ``batch_id`` starts from; nothing for the first one."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{(batch_id - 1) % 2}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")
