"""Joins that multiply one customer's rows, spread over tasks where they become very many."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000       # of one customer that a task should join at most
_SALT = "__salt"


def _hot_customers(lines: DataFrame, bills: DataFrame, devices: DataFrame, hot_rows: int) -> DataFrame:
    """Customers with more than ``hot_rows`` combinations, and over how many groups of bills to spread them."""
    sides = (lines, bills, devices)
    keys = reduce(DataFrame.unionAll, (side.select("CustomerID", F.lit(i).alias("side")) for i, side in enumerate(sides)))
    counts = keys.groupBy("CustomerID").agg(*[F.count_if(F.col("side") == i).alias(f"n{i}") for i in range(3)])
    rows = reduce(lambda a, b: a * b, (F.greatest(F.col(f"n{i}"), F.lit(1)).cast("double") for i in range(3)))
    return (counts.filter((rows > hot_rows) & (F.col("n1") > 1))
            .select("CustomerID", F.least(F.ceil(rows / hot_rows), F.col("n1")).cast("int").alias("groups")))


def join_fan_out(customers: DataFrame, lines: DataFrame, bills: DataFrame, devices: DataFrame,
                 hot_rows: int = HOT_ROWS) -> DataFrame:
    """``customers`` LEFT JOIN lines, bills and devices on ``CustomerID``.

    The joins share one shuffle on the customer. A customer with more than
    ``hot_rows`` combinations would keep a single task busy, so its bills are
    dealt into groups and its other rows are repeated for each group; the
    groups are joined apart, which gives the same rows.
    """
    hot = _hot_customers(lines, bills, devices, hot_rows)

    def repeated(side: DataFrame) -> DataFrame:
        return (side.join(hot, "CustomerID", "left")
                .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce("groups", F.lit(1)) - 1))))

    dealt = F.pmod(F.xxhash64(*bills.columns), F.coalesce("groups", F.lit(1))).cast("int")
    bills = bills.join(hot, "CustomerID", "left").withColumn(_SALT, dealt).drop("groups").withColumn("billed", F.lit(True))
    joined = repeated(customers.join(lines, "CustomerID", "left")).join(bills, ["CustomerID", _SALT], "left")
    # A hot customer has bills, so a group that got none stands for no row.
    joined = joined.filter("groups is null or billed").drop("groups", "billed")
    return joined.join(repeated(devices).drop("groups"), ["CustomerID", _SALT], "left").drop(_SALT)
