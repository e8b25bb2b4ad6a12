"""Streaming jobs over arriving usage records.

* ``usage_to_bronze``: append every arriving row with lineage columns.
* ``usage_daily_totals``: per line and day totals, updated when late rows arrive.
* ``usage_dedup``: emit each distinct row once, however late a repeat arrives.
* ``roaming_alerts``: customer-days whose roaming charges exceed a threshold.
* ``usage_windows``: daily windows per line with a lateness watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellwise.functions.lineage import stamp_lineage
from cellwise.operators.cleansers import USAGE
from cellwise.plans.merge import LAST_BATCH, PART, batch_applied, merge_sums, replace_partition, replace_rows
from cellwise.plans.tables import Target, ensure_namespace, set_table_metadata, table_properties
from cellwise.streaming.common import StreamSource, drain, stream_id

USAGE_SOURCE_TABLE = "dbo.UsageData"
TOTAL_COLUMNS = ("DataUsedGB", "VoiceMinutesUsed", "TextsSent", "RoamingCharges")


def clean_usage(rows: DataFrame) -> DataFrame:
    """Arriving rows cleaned as the usage cleanser defines (ids required, GB, rounding).

    The usage cleanser derives nothing from the business date.
    """
    return USAGE.clean(rows)


def usage_to_bronze(spark: SparkSession, source: StreamSource, target: Target, table: str,
                    checkpoint: str, source_system: str) -> StreamingQuery:
    """Append arriving rows to a bronze table with lineage columns.

    ``_ingestion_timestamp`` is the time the micro-batch ran.  The file
    sink's commit log makes each batch's files visible once, so a restart
    resumes without loss or duplicates. That log also hides every file it
    does not list, so a table that something else wrote is refused.
    """
    ensure_namespace(spark, target)
    name = target.table(table)
    known = spark.catalog.tableExists(name)
    if known and table_properties(spark, name).get("written_by") != "stream":
        raise ValueError(f"{name} was not written by a stream; its rows would be hidden")
    rows = stamp_lineage(source.read(spark), None, source_system, USAGE_SOURCE_TABLE)
    query = drain(rows.writeStream.format("parquet")
                  .option("path", target.path(table))
                  .option("checkpointLocation", checkpoint)
                  .outputMode("append")
                  .trigger(availableNow=True)
                  .start())
    if not known:
        spark.catalog.createTable(name, path=target.path(table), source="parquet", schema=rows.schema)
        set_table_metadata(spark, name, "Usage rows as they arrived, with lineage columns",
                           {"quality": "bronze", "written_by": "stream"})
    return query


def by_month(column: str) -> F.Column:
    """Storage partition of a daily row: the first day of its month."""
    return F.trunc(F.col(column), "month")


def _partial_totals(batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return batch.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in TOTAL_COLUMNS],
        F.count(F.lit(1)).alias("RecordCount"))


def usage_daily_totals(spark: SparkSession, source: StreamSource, target: Target, table: str,
                       checkpoint: str) -> StreamingQuery:
    """Keep per line and day totals of the cleaned stream in ``table``.

    Each micro-batch is aggregated per (CustomerID, SubscriptionID,
    UsageDate) and added into the stored totals; only the months it touches
    are rewritten.  No streaming state is kept, so late rows of any age
    update their day, and the batch id guards against double counting on
    replay.
    """
    keys = ("CustomerID", "SubscriptionID", "UsageDate")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_sums(batch.sparkSession, _partial_totals(batch, keys), target, table, keys,
                   TOTAL_COLUMNS + ("RecordCount",), batch_id, by_month("UsageDate"),
                   stream_id(batch.sparkSession, checkpoint))

    return drain(clean_usage(source.read(spark)).writeStream
                 .foreachBatch(apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())


def read_totals(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """The stored totals without bookkeeping columns.

    The table is refreshed first: micro-batches write it through the
    stream's own session, so this session's file listing may be stale.
    """
    spark.catalog.refreshTable(target.table(table))
    return spark.table(target.table(table)).drop(LAST_BATCH, PART)


EMITTED_IN = "EmittedInBatch"


def usage_dedup(spark: SparkSession, source: StreamSource, target: Target, table: str,
                checkpoint: str) -> StreamingQuery:
    """Emit each distinct arriving row once (all columns, NULL equal to NULL).

    The stream is aggregated per whole row, keeping the first and last
    micro-batch time the row was seen; a row whose first and last times are
    both the current batch is new and is emitted.  The aggregation combines
    copies within each task before the shuffle, so a group of re-sent copies
    holding a large share of the rows does not load one task, and the
    streaming state holds one small entry per distinct row.  Emitted rows go
    to the partition of their stream and batch id, which a replayed batch rewrites with
    the same rows.
    """
    ensure_namespace(spark, target)
    columns = source.schema.fieldNames()
    seen = (source.read(spark).withColumn("__seen", F.current_timestamp())
            .groupBy(*columns)
            .agg(F.min("__seen").alias("__first"), F.max("__seen").alias("__last")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = (batch.filter(F.col("__first") == F.col("__last")).select(*columns)
               .withColumn(EMITTED_IN, F.lit(f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}")))
        replace_partition(batch.sparkSession, new, target, table, EMITTED_IN)

    return drain(seen.writeStream.outputMode("update")
                 .foreachBatch(apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())


def read_distinct(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """The emitted distinct rows, without the batch column.

    A stream begun with a new checkpoint does not know what earlier ones
    emitted, so repeats between streams are removed here.
    """
    spark.catalog.refreshTable(target.table(table))
    return spark.table(target.table(table)).drop(EMITTED_IN).distinct()


def roaming_alerts(spark: SparkSession, source: StreamSource, target: Target, table: str,
                   alert_log: str, checkpoint: str, threshold: str = "50.00") -> StreamingQuery:
    """Track roaming charges per customer-day and log the first crossing of ``threshold``.

    ``table`` holds the running sum and row count of every customer-day;
    ``alert_log`` receives one row per customer-day when its sum first
    exceeds the threshold, with the batch that raised it.  The log is
    written before the totals and skips customer-days already logged, so
    a replayed batch raises no second alert.
    """
    keys = ("CustomerID", "UsageDate")
    ensure_namespace(spark, target)
    limit = F.lit(threshold).cast("decimal(10,2)")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stream = stream_id(session, checkpoint)
        partial = batch.groupBy(*keys).agg(F.sum("RoamingCharges").alias("RoamingCharges"),
                                           F.count(F.lit(1)).alias("RecordCount"))
        name, log = target.table(table), target.table(alert_log)
        after = F.col("RoamingCharges")
        if session.catalog.tableExists(name):
            session.catalog.refreshTable(name)
            stored = (session.table(name)
                      .join(partial.select(by_month("UsageDate").alias(PART)).distinct(), PART,
                            "left_semi")
                      .select(*keys, F.col("RoamingCharges").alias("before"), LAST_BATCH))
            partial_state = partial.join(stored, list(keys), "left")
            applied = batch_applied(F.col(LAST_BATCH), stream, batch_id)
            after = F.when(applied, F.col("before")).otherwise(
                F.when(F.col("before").isNull(), F.col("RoamingCharges"))
                .when(F.col("RoamingCharges").isNull(), F.col("before"))
                .otherwise(F.col("before") + F.col("RoamingCharges")))
        else:
            partial_state = partial
        alerts = (partial_state.filter(after > limit)
                  .select(*keys, F.lit(batch_id).cast("long").alias("AlertBatch")))
        if session.catalog.tableExists(log):
            session.catalog.refreshTable(log)
            alerts = alerts.join(session.table(log).select(*keys), list(keys), "left_anti")
        (alerts.write.mode("append").format("parquet")
         .option("path", target.path(alert_log)).saveAsTable(log))
        merge_sums(session, partial, target, table, keys, ("RoamingCharges", "RecordCount"),
                   batch_id, by_month("UsageDate"), stream)

    return drain(clean_usage(source.read(spark)).writeStream
                 .foreachBatch(apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())


def read_alerts(spark: SparkSession, target: Target, table: str,
                threshold: str = "50.00") -> DataFrame:
    """Customer-days whose summed roaming charges exceed the threshold."""
    return (read_totals(spark, target, table)
            .filter(F.col("RoamingCharges") > F.lit(threshold).cast("decimal(10,2)"))
            .select("CustomerID", "UsageDate", "RoamingCharges", "RecordCount"))


def usage_windows(spark: SparkSession, source: StreamSource, target: Target, table: str,
                  checkpoint: str, lateness: str = "3 days") -> StreamingQuery:
    """Daily usage windows per line, dropping rows later than the watermark.

    Event time is the usage date.  Windows update while open; once the
    watermark (latest event time seen minus ``lateness``) passes a
    window's end, its state is dropped and later rows for it are ignored.
    Each micro-batch's updated windows replace the stored ones.
    """
    keys = ("CustomerID", "SubscriptionID", "WindowStart")
    ensure_namespace(spark, target)
    rows = (clean_usage(source.read(spark))
            .withColumn("event_time", F.col("UsageDate").cast("timestamp"))
            .withWatermark("event_time", lateness))
    windows = (rows.groupBy(F.window("event_time", "1 day").alias("w"), "CustomerID", "SubscriptionID")
               .agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS],
                    F.count(F.lit(1)).alias("RecordCount"))
               .select("CustomerID", "SubscriptionID", F.to_date(F.col("w.start")).alias("WindowStart"),
                       *TOTAL_COLUMNS, "RecordCount"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_rows(batch.sparkSession, batch, target, table, keys, by_month("WindowStart"))

    return drain(windows.writeStream.outputMode("update")
                 .foreachBatch(apply)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
