"""Per-customer rollups shared by the profile marts.

Each rollup aggregates a cleansed fact table to one row per customer before
any join, so the profile joins see one row per customer on that side and the
aggregation combines rows map-side first: a fleet account with a large share
of all usage rows costs one partial aggregate per task, not one hot task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trailing_window(as_of: dt.date, days: int = 30):
    """Rows dated on or after ``as_of - days``; there is no upper bound."""
    return F.col("UsageDate") >= F.date_sub(F.lit(as_of), days)


def customer_usage_30d(usage_silver: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Data, voice, texts and roaming summed per customer over the trailing window.

    The window spans ``days + 1`` dates and also takes future-dated rows.
    Sums ignore NULL measures and are NULL when every value is NULL.
    """
    return (usage_silver.filter(trailing_window(as_of, days))
            .groupBy("CustomerID")
            .agg(F.sum("DataUsedGB").alias("DataUsedGB_Last30Days"),
                 F.sum("VoiceMinutesUsed").alias("VoiceMinutes_Last30Days"),
                 F.sum("TextsSent").alias("Texts_Last30Days"),
                 F.sum("RoamingCharges").alias("RoamingCharges_Last30Days")))


def customer_ticket_rollup(tickets_silver: DataFrame) -> DataFrame:
    """Ticket counts and mean resolution hours per customer over every ticket row.

    Every version and repeat of a ticket counts.  High priority means
    ``High`` or ``Critical``, closed tickets included.
    """
    return (tickets_silver.groupBy("CustomerID")
            .agg(F.count(F.lit(1)).alias("TotalTickets"),
                 F.count_if(F.col("IsClosed") == F.lit(False)).alias("OpenTickets"),
                 F.count_if(F.col("Priority").isin("High", "Critical")).alias("HighPriorityTickets"),
                 F.avg("ResolutionTimeHours").alias("AvgResolutionTimeHours")))


def customer_usage_recency(usage_silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest usage date per customer and the days from it to ``as_of``.

    Negative when the latest row is dated after ``as_of``.
    """
    return (usage_silver.groupBy("CustomerID")
            .agg(F.max("UsageDate").alias("LastUsageDate"))
            .withColumn("DaysSinceLastUsage", F.datediff(F.lit(as_of), F.col("LastUsageDate"))))
