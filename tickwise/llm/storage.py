"""Written intermediate tables in the cluster-shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tickwise.session import run_folder

_passing: list[list[str]] = []


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run below the shared folder that ``spark.checkpoint.dir`` names."""
    path = run_folder(spark, f"llm/{name}")
    for folders in _passing:
        folders.append(path)
    return path


@contextmanager
def passing_folders(spark: SparkSession) -> Iterator[None]:
    """Delete, once the block is done, every folder that was made in it."""
    folders: list[str] = []
    _passing.append(folders)
    try:
        yield
    finally:
        _passing.remove(folders)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    Later steps then read files that outlive any executor, and Spark knows the
    table's size when it plans a join.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


PART_BITS = 33  # Spark numbers rows as partition number << 33 | place in the partition


def store_numbered(frame: DataFrame, name: str) -> DataFrame:
    """Store ``frame`` as (number, row): each row as a struct, with a number of its own."""
    return store(frame.select(F.monotonically_increasing_id().alias("number"), F.struct(*(f"`{c}`" for c in frame.columns)).alias("row")), name)


def among(numbers: DataFrame, name: str) -> Column:
    """A test whether a row of ``store_numbered`` has one of ``numbers``, a table with that one column.

    The numbers are stored by partition, and a task reads those of its own
    partitions only.  So the rows stay where they lie, however many numbers there are.
    """
    path = new_folder(numbers.sparkSession, name)
    part = F.shiftright("number", PART_BITS).alias("part")
    numbers.select("number", part).repartition("part").write.partitionBy("part").parquet(path)

    def of_part(part: int) -> np.ndarray:
        files, folder = pyarrow.fs.FileSystem.from_uri(f"{path}/part={part}")
        if files.get_file_info(folder).type == pyarrow.fs.FileType.NotFound:
            return np.zeros(0, np.int64)
        found = files.get_file_info(pyarrow.fs.FileSelector(folder))
        return np.concatenate([pq.ParquetFile(files.open_input_file(file.path)).read(["number"])["number"].to_numpy()
                               for file in found if file.path.endswith(".parquet")])

    @F.pandas_udf(BooleanType())
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, own = -1, np.zeros(0, np.int64)
        for batch in batches:
            values = batch.to_numpy()
            result = np.zeros(len(values), bool)
            for part in np.unique(values >> PART_BITS).tolist():
                if part != known:
                    known, own = part, of_part(part)
                result |= np.isin(values, own)
            yield pd.Series(result)

    return kept("number")


def in_blocks(rows: DataFrame, group: str, size: str, member: str, most: int) -> DataFrame:
    """Split groups of over ``most`` rows so that any two rows of a group still meet.

    Rows of a large group fall into blocks by the hash of ``member``, and each
    pair of blocks becomes a group of its own.  ``size`` holds the row count of
    a row's group.  The new column ``block_pair`` completes the group key.
    """
    blocks = F.ceil(F.col(size) * 2 / F.lit(most)).cast("int")
    split = F.when(F.col(size) > most, blocks).otherwise(F.lit(1))
    block = F.pmod(F.xxhash64(member), split).cast("int")
    others = F.when(split == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), split - 1), lambda other: other != block))
    return (rows.select("*", block.alias("_block"), F.explode(others).alias("_other"))
            .withColumn("block_pair", F.struct(F.least("_block", "_other").alias("low"),
                                               F.greatest("_block", "_other").alias("high")))
            .drop("_block", "_other"))
