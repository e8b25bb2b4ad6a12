"""Tables stored in parts, so that a delivery or a group of customers can be replaced alone.

A part is a folder of one delivery and one slot; all rows of a customer lie in
one slot of each table. Readers of the table see neither: it lists its folders
recursively and has only its own columns. Replacing a part deletes its former
files, so nothing superseded stays on storage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER = "CustomerID"
DELIVERY = "__delivery"
SLOT = "__slot"


def slot_of(column: str, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(slots)).cast("int")


def write_parts(df: DataFrame, path: str, slots: int, delivery: int = 0, replace_all: bool = False) -> None:
    """Write ``df`` as a delivery's parts: those it has rows for, or in place of everything at ``path``.

    Rows without a customer column share a slot. A customer with very many
    rows gets several files and writing tasks.
    """
    slot = slot_of(CUSTOMER, slots) if CUSTOMER in df.columns else F.lit(0)
    (df.withColumn(DELIVERY, F.lit(delivery)).withColumn(SLOT, slot).hint("rebalance", SLOT)
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .partitionBy(DELIVERY, SLOT).parquet(path))


def register(spark: SparkSession, name: str, df: DataFrame, path: str) -> None:
    """Name the parts below ``path`` as a table with the columns of ``df``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema, recursiveFileLookup="true")


def read_parts(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The stored rows with ``DELIVERY`` and ``SLOT``; filters on these leave other folders unread."""
    schema = spark.table(name).schema.add(DELIVERY, "integer").add(SLOT, "integer")
    return spark.read.schema(schema).parquet(path)


def replace_parts(parts: DataFrame, touched: Iterable[tuple[int, int]], path: str) -> None:
    """Put the rows of ``parts`` in place of the ``touched`` (delivery, slot) folders below ``path``.

    ``parts`` must not read these folders. A folder that is left without rows
    is replaced too.
    """
    (parts.hint("rebalance", SLOT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DELIVERY, SLOT).parquet(path))
    filled = {tuple(r) for r in parts.select(DELIVERY, SLOT).distinct().collect()}
    for delivery, slot in set(touched) - filled:
        (parts.drop(DELIVERY, SLOT).limit(0)
         .write.mode("overwrite").parquet(f"{path}/{DELIVERY}={delivery}/{SLOT}={slot}"))
