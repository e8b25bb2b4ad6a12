"""Streaming jobs: results equal the batch definition, across restarts and replays.

The usage, bill and ticket rows here are made up for the tests.
"""

import datetime as dt
import os
import time
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellwise.operators.versions import exact_dedup, latest_versions
from cellwise.plans.merge import merge_sums
from cellwise.plans.tables import Target
from cellwise.streaming import billing, tickets, usage
from cellwise.streaming.common import StreamSource, stream_id
from tests.rows import RAW_SCHEMAS, raw

U = "usage_data"


def _land(spark, landing, name, df):
    path = os.path.join(landing, name)
    df.coalesce(1).write.parquet(path)
    stamp = time.time() + len(os.listdir(landing))
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _source(spark, landing, table):
    return StreamSource(f"{landing}/*", spark.createDataFrame([], RAW_SCHEMAS[table]).schema, 1)


def _usage_batches(spark):
    d = dt.date(2024, 3, 1)
    first = raw(spark, U, {"UsageID": 1, "UsageDate": d, "RoamingCharges": Decimal("30")},
                {"UsageID": 2, "UsageDate": d, "DataUsedMB": 2048},
                {"UsageID": 2, "UsageDate": d, "DataUsedMB": 2048})
    second = raw(spark, U, {"UsageID": 3, "UsageDate": d + dt.timedelta(days=5)},
                 {"UsageID": None, "UsageDate": d},
                 {"UsageID": 4, "UsageDate": d, "RoamingCharges": Decimal("25"), "DataUsedMB": None})
    third = raw(spark, U, {"UsageID": 2, "UsageDate": d, "DataUsedMB": 2048},
                {"UsageID": 5, "UsageDate": d - dt.timedelta(days=20)})
    return [first, second, third]


def _target(tmp_path, name):
    return Target(f"t_{name}_{abs(hash(str(tmp_path))) % 10**8}", str(tmp_path / "wh"))


def test_daily_totals_survive_restart(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    batches = _usage_batches(spark)
    target = _target(tmp_path, "totals")
    for i, b in enumerate(batches[:2]):
        _land(spark, landing, f"a{i}", b)
    usage.usage_daily_totals(spark, _source(spark, landing, U), target, "totals", ckpt)
    _land(spark, landing, "a2", batches[2])
    usage.usage_daily_totals(spark, _source(spark, landing, U), target, "totals", ckpt)
    got = usage.read_totals(spark, target, "totals")
    allrows = batches[0].unionByName(batches[1]).unionByName(batches[2])
    cleaned = usage.clean_usage(allrows)
    want = cleaned.groupBy("CustomerID", "SubscriptionID", "UsageDate").agg(
        *[F.sum(c).alias(c) for c in usage.TOTAL_COLUMNS], F.count(F.lit(1)).alias("RecordCount"))
    cols = want.columns
    assert Counter(map(tuple, got.select(cols).collect())) == Counter(map(tuple, want.collect()))


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    target = _target(tmp_path, "replay")
    keys = ("CustomerID", "UsageDate")
    part = F.trunc(F.col("UsageDate"), "month")
    batch = spark.createDataFrame([(1, dt.date(2024, 3, 1), Decimal("5.00"), 2)],
                                  "CustomerID bigint, UsageDate date, RoamingCharges decimal(20,2), RecordCount bigint")
    # A second stream counts its batches from 0 again; its rows are new all the same.
    for stream, batch_id in (("a", 0), ("a", 1), ("a", 1), ("b", 0), ("a", 1), ("b", 0)):
        merge_sums(spark, batch, target, "sums", keys, ("RoamingCharges", "RecordCount"), batch_id, part, stream)
    r = spark.table(target.table("sums")).first()
    assert (r.RoamingCharges, r.RecordCount) == (Decimal("15.00"), 6)


def test_new_checkpoint_adds_to_existing_tables(spark, tmp_path):
    target = _target(tmp_path, "second_stream")
    t0 = dt.datetime(2024, 1, 1)
    for n in (1, 2):
        for table, row in ((U, {"UsageID": n, "RoamingCharges": Decimal("30.00")}),
                           ("service_tickets", {"TicketID": n, "Status": "Open", "Priority": "High",
                                                "LastModified": t0})):
            landing = str(tmp_path / f"landing-{table}-{n}")
            os.makedirs(landing)
            _land(spark, landing, "a0", raw(spark, table, row))
            source, checkpoint = _source(spark, landing, table), str(tmp_path / f"checkpoint-{table}-{n}")
            if table == U:
                usage.usage_daily_totals(spark, source, target, "totals", checkpoint + "-totals")
                usage.roaming_alerts(spark, source, target, "roam", "alerts", checkpoint + "-alerts")
            else:
                tickets.ticket_backlog(spark, source, target, "cur", "backlog", checkpoint, buckets=4)
    assert usage.read_totals(spark, target, "totals").agg(F.sum("RecordCount")).first()[0] == 2
    assert usage.read_alerts(spark, target, "roam").first().RoamingCharges == Decimal("60.00")
    assert tickets.read_backlog(spark, target, "backlog").first().OpenTickets == 2


def test_bronze_stream_refuses_a_table_written_otherwise(spark, tmp_path):
    from cellwise.plans.tables import materialize_table
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    target = _target(tmp_path, "landed")
    rows = raw(spark, U, {"UsageID": 1})
    materialize_table(spark, rows, target, "bronze")
    _land(spark, landing, "a0", rows)
    with pytest.raises(ValueError):
        usage.usage_to_bronze(spark, _source(spark, landing, U), target, "bronze", str(tmp_path / "c"), "label")
    assert spark.read.parquet(target.path("bronze")).count() == 1


def test_dedup_stream_emits_each_distinct_row_once(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    batches = _usage_batches(spark)
    target = _target(tmp_path, "dedup")
    _land(spark, landing, "a0", batches[0])
    usage.usage_dedup(spark, _source(spark, landing, U), target, "distinct_rows", ckpt)
    _land(spark, landing, "a1", batches[1])
    _land(spark, landing, "a2", batches[2])
    usage.usage_dedup(spark, _source(spark, landing, U), target, "distinct_rows", ckpt)
    got = usage.read_distinct(spark, target, "distinct_rows")
    want = exact_dedup(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_bronze_stream_restart_adds_nothing_twice(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    batches = _usage_batches(spark)
    target = _target(tmp_path, "bronze")
    _land(spark, landing, "a0", batches[0])
    usage.usage_to_bronze(spark, _source(spark, landing, U), target, "bronze", ckpt, "test_label")
    usage.usage_to_bronze(spark, _source(spark, landing, U), target, "bronze", ckpt, "test_label")
    _land(spark, landing, "a1", batches[1])
    usage.usage_to_bronze(spark, _source(spark, landing, U), target, "bronze", ckpt, "test_label")
    got = spark.read.parquet(target.path("bronze"))
    assert got.count() == 6
    assert got.select("_source_system", "_source_table").distinct().collect() == [("test_label", "dbo.UsageData")]


def test_bill_versions_upserted_in_any_order(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    newer = raw(spark, "billing", {"BillingID": 1, "PaymentStatus": "Paid", "LastModified": t1})
    older = raw(spark, "billing", {"BillingID": 1, "PaymentStatus": "Pending", "LastModified": t0},
                {"BillingID": None}, {"BillingID": 2, "LastModified": t0})
    target = _target(tmp_path, "bills")
    _land(spark, landing, "a0", newer)
    _land(spark, landing, "a1", older)
    billing.billing_upsert(spark, _source(spark, landing, "billing"), target, "bills", ckpt, buckets=4)
    got = billing.read_current(spark, target, "bills")
    want = latest_versions(newer.unionByName(older), "BillingID")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(got.columns).collect()))


def test_reopened_ticket_moves_between_counts(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    target = _target(tmp_path, "backlog")
    _land(spark, landing, "a0", raw(spark, "service_tickets",
                                    {"TicketID": 1, "Status": "Closed", "LastModified": t0},
                                    {"TicketID": 2, "Status": None, "Priority": None, "LastModified": t0}))
    tickets.ticket_backlog(spark, _source(spark, landing, "service_tickets"), target, "cur", "backlog",
                           ckpt, buckets=4)
    assert {(r.Priority, r.OpenTickets, r.ClosedTickets)
            for r in tickets.read_backlog(spark, target, "backlog").collect()} == {("Low", 0, 1), (None, 1, 0)}
    _land(spark, landing, "a1", raw(spark, "service_tickets",
                                    {"TicketID": 1, "Status": "Open", "LastModified": t1},
                                    {"TicketID": 3, "CustomerID": None, "LastModified": t1}))
    tickets.ticket_backlog(spark, _source(spark, landing, "service_tickets"), target, "cur", "backlog",
                           ckpt, buckets=4)
    assert {(r.Priority, r.OpenTickets, r.ClosedTickets)
            for r in tickets.read_backlog(spark, target, "backlog").collect()} == {("Low", 1, 0), (None, 1, 0)}


def test_roaming_alert_raised_once_when_crossing(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    batches = _usage_batches(spark)
    target = _target(tmp_path, "roam")
    for i, b in enumerate(batches):
        _land(spark, landing, f"a{i}", b)
    usage.roaming_alerts(spark, _source(spark, landing, U), target, "roam", "alerts", ckpt)
    got = usage.read_alerts(spark, target, "roam").collect()
    assert [(r.RoamingCharges, r.RecordCount) for r in got] == [(Decimal("55.00"), 5)]
    log = spark.table(target.table("alerts")).collect()
    assert len(log) == 1 and log[0].AlertBatch == 1


def test_watermark_drops_rows_later_than_lateness(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    d = dt.date(2024, 3, 10)
    target = _target(tmp_path, "windows")
    _land(spark, landing, "a0", raw(spark, U, {"UsageID": 1, "UsageDate": d}))
    _land(spark, landing, "a1", raw(spark, U, {"UsageID": 2, "UsageDate": d + dt.timedelta(days=1)}))
    _land(spark, landing, "a2", raw(spark, U, {"UsageID": 3, "UsageDate": d - dt.timedelta(days=10)},
                                    {"UsageID": 4, "UsageDate": d}))
    usage.usage_windows(spark, _source(spark, landing, U), target, "w", ckpt, lateness="3 days")
    got = {(r.WindowStart, r.RecordCount) for r in usage.read_totals(spark, target, "w").collect()}
    assert got == {(d, 2), (d + dt.timedelta(days=1), 1)}


def test_backlog_change_replay_is_not_applied_twice(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    target = _target(tmp_path, "backlog_replay")
    t0 = dt.datetime(2024, 1, 1)
    _land(spark, landing, "a0", raw(spark, "service_tickets", *[
        {"TicketID": i, "Status": "Open" if i % 2 else "Closed", "Priority": "High", "LastModified": t0}
        for i in range(10)]))
    tickets.ticket_backlog(spark, _source(spark, landing, "service_tickets"), target, "cur", "backlog",
                           ckpt, buckets=4)
    changes = spark.table(target.table("backlog_changes"))
    name = f"{stream_id(spark, ckpt)}-0"
    assert tickets._logged(spark, target.table("backlog_changes"), name)
    assert changes.count() == 1
    got = {(r.Priority, r.OpenTickets, r.ClosedTickets) for r in tickets.read_backlog(spark, target, "backlog").collect()}
    assert got == {("High", 5, 5)}


def test_dedup_batch_output_is_replaced_on_replay(spark, tmp_path):
    from cellwise.plans.merge import replace_partition
    target = _target(tmp_path, "dedup_replay")
    rows = raw(spark, U, {"UsageID": 1}, {"UsageID": 2}).withColumn(usage.EMITTED_IN, F.lit("stream-7"))
    for _ in range(2):
        replace_partition(spark, rows, target, "emitted", usage.EMITTED_IN)
    assert usage.read_distinct(spark, target, "emitted").count() == 2
