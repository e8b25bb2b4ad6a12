"""Streaming upsert of bill versions into a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellwise.plans.merge import current_table, upsert_latest
from cellwise.plans.tables import Target
from cellwise.streaming.common import StreamSource, drain


def billing_upsert(spark: SparkSession, source: StreamSource, target: Target, table: str,
                   checkpoint: str, buckets: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of bill versions into ``table`` by BillingID.

    A stored bill is replaced only by a version with a greater
    LastModified; new ids are inserted; NULL ids are ignored.  The merge is
    idempotent, so replaying a batch after a failure changes nothing, and
    the result does not depend on arrival order or batch boundaries.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, target, table, "BillingID", buckets=buckets,
                      comment="Current state of bills, maintained from the bill stream")

    return drain(source.read(spark).writeStream
                 .foreachBatch(apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())


def read_current(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """The stored current state, refreshed after the stream's writes."""
    spark.catalog.refreshTable(target.table(table))
    return current_table(spark, target, table)
