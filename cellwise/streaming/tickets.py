"""Streaming ticket backlog per priority, each ticket counted by its latest version.

Each micro-batch touches few tickets, so the backlog is maintained from
per-batch count changes instead of re-counting every ticket: the batch's
tickets are looked up in the current-state table (only the hash buckets
they fall in are read), their old and new latest versions give a per
priority change (-1 for the version a ticket leaves, +1 for the one it
takes), and that change is logged under the stream and batch id before the current
state is merged.  The backlog is the sum of the logged changes.

Replays are safe: a batch whose change is already logged is not
recomputed, and the current-state merge is idempotent.  A batch whose
change is empty logs nothing, and recomputing it after a replay again
gives no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwise.operators.versions import latest_versions
from cellwise.plans.merge import BUCKET, current_table, upsert_latest, with_bucket
from cellwise.plans.tables import Target, ensure_namespace, materialize_table, table_properties
from cellwise.streaming.common import StreamSource, drain, stream_id

BATCH = "BatchId"


def backlog(current: DataFrame) -> DataFrame:
    """Open and closed tickets per priority from one row per ticket."""
    closed = F.coalesce(F.col("Status") == "Closed", F.lit(False))
    return (current.groupBy("Priority")
            .agg(F.count_if(~closed).alias("OpenTickets"), F.count_if(closed).alias("ClosedTickets")))


def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    closed = F.coalesce(F.col("Status") == "Closed", F.lit(False))
    return rows.select("Priority", F.when(closed, 0).otherwise(sign).alias("open"),
                       F.when(closed, sign).otherwise(0).alias("closed"))


def backlog_change(session: SparkSession, batch: DataFrame, target: Target, current_name: str,
                   buckets: int | None) -> DataFrame:
    """Per-priority change in open and closed counts that merging ``batch`` causes."""
    table = target.table(current_name)
    exists = session.catalog.tableExists(table)
    if exists:
        buckets = int(table_properties(session, table).get("merge_buckets", buckets or 64))
    incoming = latest_versions(with_bucket(batch, "TicketID", buckets or 64), "TicketID")
    if exists:
        session.catalog.refreshTable(table)
        stored = session.table(table)
        old = (stored.join(incoming.select(BUCKET).distinct(), BUCKET, "left_semi")
               .join(incoming.select("TicketID"), "TicketID", "left_semi"))
        new = latest_versions(old.unionByName(incoming.select(*stored.columns)), "TicketID")
        moves = _contribution(old, -1).unionByName(_contribution(new, 1))
    else:
        moves = _contribution(incoming, 1)
    return (moves.groupBy("Priority").agg(F.sum("open").alias("OpenChange"),
                                          F.sum("closed").alias("ClosedChange"))
            .filter((F.col("OpenChange") != 0) | (F.col("ClosedChange") != 0)))


def _logged(session: SparkSession, log: str, batch: str) -> bool:
    if not session.catalog.tableExists(log):
        return False
    session.catalog.refreshTable(log)
    return session.table(log).filter(F.col(BATCH) == batch).limit(1).count() > 0


def ticket_backlog(spark: SparkSession, source: StreamSource, target: Target,
                   current_name: str, backlog_name: str, checkpoint: str,
                   buckets: int | None = None) -> StreamingQuery:
    """Maintain the latest version of every ticket and the backlog it implies.

    Rows with a NULL TicketID or CustomerID are ignored.  A ticket that is
    reopened or closed in a later version moves between the counts.  The
    per-batch changes are kept in ``<backlog_name>_changes``; the backlog
    table is rebuilt from them (a few rows per batch) after each batch.
    """
    ensure_namespace(spark, target)
    log_name = f"{backlog_name}_changes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = batch.filter(F.col("TicketID").isNotNull() & F.col("CustomerID").isNotNull())
        log = target.table(log_name)
        name = f"{stream_id(session, checkpoint)}-{batch_id}"
        if not _logged(session, log, name):
            change = backlog_change(session, valid, target, current_name, buckets)
            (change.withColumn(BATCH, F.lit(name))
             .write.mode("append").format("parquet").option("path", target.path(log_name))
             .saveAsTable(log))
        upsert_latest(session, valid, target, current_name, "TicketID", buckets=buckets,
                      comment="Current state of tickets, maintained from the ticket stream")
        session.catalog.refreshTable(log)
        materialize_table(session, _sum_changes(session.table(log)), target, backlog_name,
                          "Open and closed tickets per priority", {"quality": "streaming"})

    return drain(source.read(spark).writeStream
                 .foreachBatch(apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())


def _sum_changes(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("Priority")
            .agg(F.sum("OpenChange").cast("bigint").alias("OpenTickets"),
                 F.sum("ClosedChange").cast("bigint").alias("ClosedTickets"))
            .filter((F.col("OpenTickets") != 0) | (F.col("ClosedTickets") != 0)))


def read_backlog(spark: SparkSession, target: Target, backlog_name: str) -> DataFrame:
    """The stored backlog, refreshed after the stream's writes."""
    spark.catalog.refreshTable(target.table(backlog_name))
    return spark.table(target.table(backlog_name))


def read_current(spark: SparkSession, target: Target, current_name: str) -> DataFrame:
    spark.catalog.refreshTable(target.table(current_name))
    return current_table(spark, target, current_name)
