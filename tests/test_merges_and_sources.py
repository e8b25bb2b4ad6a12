"""Current-state merges, change history, JDBC reads and schema checks on small built rows.

Customer, bill and usage rows here are made up for the tests.
"""

import datetime as dt
import uuid
from collections import Counter

import pytest

from cellwise.operators.profiling import SchemaMismatch, assert_conformant, conformance_rows
from cellwise.operators.versions import change_history, latest_versions
from cellwise.plans.merge import upsert_latest
from cellwise.plans.tables import Target
from tests.rows import raw

T0, T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_upsert_keeps_newest_version_and_is_repeatable(spark, tmp_path):
    target = Target(f"m_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    first = raw(spark, "billing", {"BillingID": 1, "PaymentStatus": "Pending", "LastModified": T1},
                {"BillingID": 2, "LastModified": T0}, {"BillingID": None, "LastModified": T2})
    later = raw(spark, "billing", {"BillingID": 1, "PaymentStatus": "Paid", "LastModified": T0},
                {"BillingID": 3, "LastModified": T2}, {"BillingID": 2, "PaymentStatus": "Overdue",
                                                        "LastModified": T2})
    upsert_latest(spark, first, target, "bills", "BillingID", buckets=4)
    once = upsert_latest(spark, later, target, "bills", "BillingID", buckets=4)
    twice = upsert_latest(spark, later, target, "bills", "BillingID", buckets=4)
    got = {r.BillingID: r.PaymentStatus for r in twice.collect()}
    assert got == {1: "Pending", 2: "Overdue", 3: "Paid"}
    assert _bag(once) == _bag(twice)
    assert _bag(twice) == _bag(latest_versions(first.unionByName(later), "BillingID").select(twice.columns))


def test_change_history_intervals(spark):
    rows = raw(spark, "customers", {"CustomerID": 1, "City": "A", "LastModified": T0},
               {"CustomerID": 1, "City": "A", "LastModified": T0},
               {"CustomerID": 1, "City": "A", "LastModified": T1},
               {"CustomerID": 1, "City": "B", "LastModified": T2},
               {"CustomerID": None, "LastModified": T2}, {"CustomerID": 2, "LastModified": T1})
    got = sorted((r.CustomerID, r.ValidFrom, r.ValidTo, r.IsCurrent)
                 for r in change_history(rows, "CustomerID").collect())
    assert got == [(1, T0, T1, False), (1, T1, T2, False), (1, T2, None, True), (2, T1, None, True)]


def _derby(spark, df, table):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]}"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    (df.write.format("jdbc").option("url", url + ";create=true").option("dbtable", table)
     .option("driver", props["driver"]).mode("overwrite").save())
    return url, props


def test_schema_conformance_statuses_and_refusal(spark):
    sources = {"plans": raw(spark, "plans", {}).drop("PlanType"),
               "billing": raw(spark, "billing", {}).withColumnRenamed("BillingID", "billingid")}
    rows = {(t, c): s for t, c, _, _, s in conformance_rows(sources)}
    assert rows[("plans", "PlanType")] == "missing"
    assert rows[("plans", "MonthlyPrice")] == "ok"
    assert rows[("plans", "VoiceMinutes")] == "cast"
    assert rows[("billing", "BillingID")] == "ok"
    assert rows[("billing", "TotalAmount")] == "cast"
    with pytest.raises(SchemaMismatch):
        assert_conformant(sources)


def test_new_current_table_sizes_its_buckets(spark, tmp_path):
    from cellwise.plans.tables import table_properties
    target = Target(f"m_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    small = str(tmp_path / "small")
    raw(spark, "billing", {"BillingID": 1}, {"BillingID": 2}).write.parquet(small)
    rows = spark.read.parquet(small)
    upsert_latest(spark, rows, target, "bills", "BillingID")
    assert table_properties(spark, target.table("bills"))["merge_buckets"] == "4"
    upsert_latest(spark, rows, target, "bills", "BillingID", buckets=99)
    assert table_properties(spark, target.table("bills"))["merge_buckets"] == "4"


def test_history_merged_in_batches_equals_one_pass(spark, tmp_path):
    from cellwise.plans.merge import merge_history
    target = Target(f"h_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    early = raw(spark, "customers", {"CustomerID": 1, "LastModified": T0}, {"CustomerID": 2, "LastModified": T1},
                {"CustomerID": None, "LastModified": T0})
    late = raw(spark, "customers", {"CustomerID": 1, "City": "B", "LastModified": T2},
               {"CustomerID": 1, "LastModified": T1}, {"CustomerID": 2, "LastModified": T1})
    merge_history(spark, early, target, "hist", "CustomerID", buckets=4)
    merge_history(spark, late, target, "hist", "CustomerID", buckets=4)
    got = merge_history(spark, late, target, "hist", "CustomerID", buckets=4)
    want = change_history(early.unionByName(late), "CustomerID")
    assert _bag(got) == _bag(want.select(got.columns))


def test_shuffle_partition_sizing():
    from cellwise.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024**2) == 200
    assert shuffle_partitions_for(1024**4) == 4096
    assert shuffle_partitions_for(100 * 1024**5) == 100_000


def test_merge_leaves_other_buckets_alone_when_the_session_overwrites_statically(spark, tmp_path):
    target = Target(f"m_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    rows = raw(spark, "billing", *[{"BillingID": i, "LastModified": T0} for i in range(40)])
    upsert_latest(spark, rows, target, "bills", "BillingID", buckets=8)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    late = raw(spark, "billing", {"BillingID": 3, "LastModified": T2})
    assert upsert_latest(spark, late, target, "bills", "BillingID").count() == 40
