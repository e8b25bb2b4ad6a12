"""Streams that report what has not happened in time: open tickets and unpaid bills.

A deadline passes without a row that says so.  After every micro-batch two
groups of keys are judged: those the batch has rows of, and those whose
deadline the stream's clock has passed since the batch before.  The clock is
the latest event time seen in any row.  Judging looks at all rows of a key, so
rows may arrive late and in any order: a later judgement of the same key
replaces the earlier one.

All rows and judgements are kept in batch logs, which a repeated batch
replaces, so a restart neither loses nor repeats a report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.operators.assurance import single_payments
from cellwise.operators.marts import sla_limit_hours
from cellwise.operators.versions import distinct_versions
from cellwise.settings import midnight
from cellwise.streaming.batch_log import read_batches, write_batch
from cellwise.streaming.common import StreamSource, drain, stream_id

JUDGED_IN = "JudgedIn"


@dataclass(frozen=True)
class Deadline:
    """What a stream watches.

    ``happened`` is a row's event time, ``due`` the moment at which its key has
    to be judged again.  ``judge`` takes all rows of some keys and the clock,
    and returns the rows to report.
    """

    key: str
    happened: Column
    due: Column
    judge: Callable[[DataFrame, Column], DataFrame]


def _micros(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _latest(rows: DataFrame, deadline: Deadline, until: int) -> int:
    """The clock after ``rows``, in microseconds; it stops at ``until``."""
    seen = rows.agg(F.unix_micros(F.max(deadline.happened))).first()[0]
    return until if seen is None else min(seen, until)


def _judge(rows: DataFrame, touched: DataFrame, deadline: Deadline, since: int | None, clock: int,
           path: str, number: int) -> None:
    """Judge the touched keys and those due from ``since`` to before ``clock``; store it as batch ``number``."""
    now, key = F.timestamp_micros(F.lit(clock)), deadline.key
    passed = deadline.due < now
    if since is not None:
        passed = passed & (deadline.due >= F.timestamp_micros(F.lit(since)))
    keys = touched.select(key).unionByName(rows.filter(passed).select(key)).distinct()
    reports = deadline.judge(rows.join(keys, key, "left_semi"), now)
    # Keys without a report keep a row of NULLs, which takes back what was reported before.
    write_batch(keys.join(reports, key, "left").withColumn(JUDGED_IN, F.lit(number)), path, number)


def _stored_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches the stream has completed."""
    names = spark.read.text(f"{checkpoint}/commits").select(F.element_at(F.split(F.input_file_name(), "/"), -1))
    return names.agg(F.max(names[0].cast("int"))).first()[0] + 1


def watch(spark: SparkSession, rows: DataFrame, deadline: Deadline, folder: str, checkpoint: str,
          until: dt.datetime) -> DataFrame:
    """Process what has arrived on the stream ``rows``, then let the clock run to ``until``.

    Returns the reports that hold at ``until``.  Rows without a key are ignored.
    """
    schema, end = rows.schema, _micros(until)

    def paths(session: SparkSession) -> tuple[str, str]:
        own = f"{folder}/{stream_id(session, checkpoint)}"
        return f"{own}/rows", f"{own}/reports"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session, number = batch.sparkSession, batch_id + 1
        seen, reported = paths(session)
        write_batch(batch.filter(F.col(deadline.key).isNotNull()), seen, number)
        before = read_batches(session, seen, schema, number - 1)
        every = read_batches(session, seen, schema, number)
        since = _latest(before, deadline, end) if batch_id else None
        _judge(every, batch.filter(F.col(deadline.key).isNotNull()), deadline, since,
               _latest(every, deadline, end), reported, number)

    drain(rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
          .trigger(availableNow=True).start())
    number = _stored_batches(spark, checkpoint)
    seen, reported = paths(spark)
    every = read_batches(spark, seen, schema, number)
    # The next micro-batch will take the place of this judgement, and judge anew what it finds due.
    _judge(every, every.limit(0), deadline, _latest(every, deadline, end), end, reported, number + 1)
    return _reports(spark, deadline.key, reported, number + 1)


def _reports(spark: SparkSession, key: str, path: str, last: int) -> DataFrame:
    """The latest judgement of every key that has something to report."""
    judged = read_batches(spark, path, spark.read.parquet(f"{path}/{last}").schema, last)
    newest = judged.groupBy(key).agg(F.max(JUDGED_IN).alias(JUDGED_IN))
    return (judged.join(newest, [key, JUDGED_IN], "left_semi").drop(JUDGED_IN)
            .dropna("all", subset=[c for c in judged.columns if c not in (key, JUDGED_IN)]))


# ------------------------------------------------------------------- tickets

def open_ticket_alarms(spark: SparkSession, tickets: StreamSource, folder: str, checkpoint: str,
                       as_of: dt.date) -> DataFrame:
    """One alarm per ticket that stood unclosed when its resolution limit had passed, before ``as_of``.

    ``AlarmAt`` is the first such moment: the end of the limit, or the version
    that reopened the ticket, shortened its limit or made it known later.
    """
    due = F.col("OpenedDate") + F.make_dt_interval(hours=sla_limit_hours().cast("int"))

    def judge(versions: DataFrame, now: Column) -> DataFrame:
        following = F.lead("LastModified").over(Window.partitionBy("TicketID").orderBy("LastModified"))
        late = (distinct_versions(versions, "TicketID").withColumn("replaced", following)
                .withColumn("DueAt", due).filter("DueAt IS NOT NULL AND NOT Status <=> 'Closed'")
                .withColumn("AlarmAt", F.greatest("LastModified", "DueAt"))
                .filter((F.col("AlarmAt") < now) & (F.col("replaced").isNull() | (F.col("AlarmAt") < F.col("replaced")))))
        return (late.groupBy("TicketID").agg(F.min(F.struct("AlarmAt", "DueAt", "Priority")).alias("first"))
                .select("TicketID", "first.Priority", "first.DueAt", "first.AlarmAt"))

    watched = Deadline("TicketID", F.col("LastModified"),
                       F.when(due.isNotNull(), F.greatest("LastModified", due)), judge)
    rows = tickets.read(spark).select("TicketID", "LastModified", "OpenedDate", "Priority", "Status")
    return watch(spark, rows, watched, folder, checkpoint, midnight(as_of))


# --------------------------------------------------------------------- bills

def bill_payment_matching(spark: SparkSession, bills: StreamSource, payments: StreamSource, folder: str,
                          checkpoint: str, as_of: dt.date, window_days: int = 30) -> DataFrame:
    """Bills with the payments made within ``window_days``, and bills that had none by then.

    A bill's first version counts.  An unpaid bill has NULL payment columns; it
    is reported once its window has passed, and taken back if a payment made in
    time still arrives.
    """
    last_day = F.date_add("Date", window_days)

    def judge(rows: DataFrame, now: Column) -> DataFrame:
        first = (rows.filter("PaymentID IS NULL").groupBy("BillingID")
                 .agg(F.min(F.struct("LastModified", "Date", "Amount")).alias("bill"))
                 .select("BillingID", F.col("bill.Date").alias("BillingDate"), F.col("bill.Amount").alias("TotalAmount")))
        paid = single_payments(rows.filter("PaymentID IS NOT NULL")).select(
            F.col("BillingID").alias("paid_bill"), "PaymentID", F.col("Date").alias("PaymentDate"), "Amount")
        in_time = F.col("PaymentDate").between(F.col("BillingDate"), F.date_add("BillingDate", window_days))
        return (first.join(paid, (F.col("BillingID") == F.col("paid_bill")) & in_time, "left").drop("paid_bill")
                .filter(F.col("PaymentID").isNotNull() | (F.date_add("BillingDate", window_days) < F.to_date(now))))

    # A bill is due when the last moment of its window has passed.
    closes = F.date_add(last_day, 1).cast("timestamp") - F.expr("INTERVAL '0.000001' SECOND")
    watched = Deadline("BillingID", F.col("Date").cast("timestamp"), F.when(F.col("PaymentID").isNull(), closes), judge)
    billed = bills.read(spark).select("BillingID", "LastModified", F.lit(None).cast("bigint").alias("PaymentID"),
                                      F.col("BillingDate").alias("Date"), F.col("TotalAmount").alias("Amount"))
    received = payments.read(spark).select("BillingID", F.lit(None).cast("timestamp").alias("LastModified"),
                                           "PaymentID", F.col("PaymentDate").alias("Date"), "Amount")
    return watch(spark, billed.unionByName(received), watched, folder, checkpoint, midnight(as_of))
