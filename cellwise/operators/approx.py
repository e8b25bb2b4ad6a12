"""Approximate aggregates for dashboards over very large tables.

These trade a bounded error for fixed-size, mergeable state: each task
builds a sketch of its rows and the sketches are merged, so no group's
values are ever gathered in one place.

* distinct customers per city: HyperLogLog++ (``approx_count_distinct``)
* resolution-time quantiles: Greenwald-Khanna summaries (``percentile_approx``)
* heavy usage producers: a frequent-items sketch (``approx_top_k``)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_active_customers_by_city(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active customers per (State, City).

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps
    estimates well inside a 5% error.  The set of cities is exact.
    """
    return (customers.filter(F.col("AccountStatus") == "Active")
            .groupBy("State", "City")
            .agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("ActiveCustomers")))


def approx_resolution_quantiles(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile resolution hours per issue type and priority.

    Each estimate is a value of the group whose rank is within
    ``1 / accuracy`` of the group's rows from the exact quantile's rank.
    """
    hours = F.col("ResolutionTimeHours").cast("double")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (tickets.filter((F.col("IsClosed") == F.lit(True)) & F.col("ResolutionTimeHours").isNotNull())
            .groupBy("IssueType", "Priority")
            .agg(F.count(F.lit(1)).alias("Rows"), q.alias("q"))
            .select("IssueType", "Priority", "Rows",
                    F.col("q")[0].alias("P50"), F.col("q")[1].alias("P90"), F.col("q")[2].alias("P99")))


def approx_heavy_usage_customers(usage: DataFrame, min_share: float = 0.0075,
                                 k: int = 1000, items_tracked: int = 100_000) -> DataFrame:
    """Customers producing a large share of usage rows, with estimated counts.

    One pass computes the exact row count N and a frequent-items sketch of
    CustomerID.  The sketch's count error is a small fraction of N
    (about 3.5 N / ``items_tracked``), and at most ``1 / min_share``
    customers can reach ``min_share``, so ``k`` above that returns every
    candidate.  Customers whose estimated share is at least ``min_share``
    are reported.
    """
    if k * min_share < 1:
        raise ValueError("k must cover every customer that can reach min_share")
    summary = usage.agg(
        F.count(F.lit(1)).alias("N"),
        F.expr(f"approx_top_k(CustomerID, {k}, {items_tracked})").alias("top"))
    return (summary.select("N", F.explode("top").alias("t"))
            .select(F.col("t.item").cast("bigint").alias("CustomerID"),
                    F.col("t.count").cast("double").alias("EstimatedRows"),
                    (F.col("t.count") / F.col("N")).cast("double").alias("Share"))
            .filter(F.col("Share") >= F.lit(min_share)))
