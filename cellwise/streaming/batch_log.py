"""Rows of a stream's micro-batches, kept in few folders without rewriting old ones.

Batch number ``n`` (from 1) writes one folder.  It holds the batch's own rows
and those of the batches before it, as many as the largest power of two that
divides ``n`` says: 1, 1-2, 3, 1-4, 5, 5-6, 7, 1-8.  Any number of batches is
thus read from a handful of folders, and a row is copied about once each time
the number of batches doubles.  A batch that is repeated after a failure
replaces its own folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _folders(path: str, after: int, last: int) -> list[str]:
    """The folders that together hold the batches ``after + 1`` to ``last``."""
    found = []
    while last > after:
        found.append(f"{path}/{last}")
        last -= last & -last
    return found


def read_batches(spark: SparkSession, path: str, schema: StructType, last: int) -> DataFrame:
    """The rows of the first ``last`` batches."""
    folders = _folders(path, 0, last)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, number: int) -> None:
    """Store the rows of batch ``number``; all batches before it must be stored."""
    earlier = _folders(path, number - (number & -number), number - 1)
    if earlier:
        rows = rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*earlier))
    # Adaptive execution joins small parts, so that merged folders hold few files of a good size.
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path}/{number}")
