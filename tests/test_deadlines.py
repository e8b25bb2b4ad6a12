"""Alarms and unpaid bills from streams whose rows arrive late, in any order and over restarts (made-up rows)."""

import datetime as dt
import os
import time
from decimal import Decimal

from cellwise.streaming.batch_log import read_batches, write_batch
from cellwise.streaming.common import StreamSource
from cellwise.streaming.deadlines import bill_payment_matching, open_ticket_alarms
from tests.rows import raw

PAYMENT = "PaymentID bigint, BillingID bigint, PaymentDate date, Amount decimal(12,3)"


def _land(landing, df):
    number = len(os.listdir(landing)) if os.path.isdir(landing) else 0
    df.coalesce(1).write.parquet(f"{landing}/{number}")
    stamp = time.time() - 1000 + number
    for name in os.listdir(f"{landing}/{number}"):
        os.utime(f"{landing}/{number}/{name}", (stamp, stamp))
    return StreamSource(f"{landing}/*", df.schema, max_files_per_trigger=1)


def test_batches_are_read_from_few_folders_and_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "log")
    for n in (1, 2, 3, 4, 4, 5, 6, 7, 7):
        write_batch(spark.createDataFrame([(n,)], "n int"), path, n)
    for last in range(8):
        rows = read_batches(spark, path, spark.createDataFrame([], "n int").schema, last)
        assert sorted(r.n for r in rows.collect()) == list(range(1, last + 1))
        assert len({os.path.dirname(f) for f in rows.inputFiles()}) == last.bit_count()


def _ticket(hour, **values):
    start = dt.datetime(2024, 1, 1)
    return dict(OpenedDate=start, Priority="Critical", Status="Open", LastModified=start + dt.timedelta(hours=hour)) | values


def test_tickets_raise_one_alarm_when_their_limit_passes(spark, tmp_path):
    def run(*rows):
        source = _land(str(tmp_path / "in"), raw(spark, "service_tickets", *rows))
        found = open_ticket_alarms(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"), dt.date(2024, 1, 5))
        return {r.TicketID: (r.AlarmAt - dt.datetime(2024, 1, 1)).total_seconds() / 3600 for r in found.collect()}

    # 1 stays open; 2 is closed in time; 3 is closed late; 4 has no limit; 5 is not due before the end.
    first = run(_ticket(0, TicketID=1), _ticket(0, TicketID=2), _ticket(20, TicketID=2, Status="Closed"),
                _ticket(0, TicketID=3), _ticket(30, TicketID=3, Status="Closed"), _ticket(0, TicketID=4, Priority="none"),
                _ticket(0, TicketID=5, Priority="Low"), _ticket(0, TicketID=None))
    assert first == {1: 24, 3: 24}
    # Late news: 1 had been closed before the limit; 2 is reopened after it; 3 is reopened, which adds nothing.
    late = _ticket(10, TicketID=1, Status="Closed"), _ticket(50, TicketID=2, Status=None), _ticket(60, TicketID=3)
    assert run(*late) == {2: 50, 3: 24}
    assert run(*late, *late) == {2: 50, 3: 24}


def test_bills_match_payments_in_time_whichever_comes_first(spark, tmp_path):
    def day(month, n):
        return dt.date(2024, month, n)

    def run(bills, payments):
        billed = _land(str(tmp_path / "bills"), raw(spark, "billing", *bills))
        paid = _land(str(tmp_path / "payments"), spark.createDataFrame(payments, PAYMENT))
        found = bill_payment_matching(spark, billed, paid, str(tmp_path / "out"), str(tmp_path / "checkpoint"), day(3, 1))
        return sorted((r.BillingID, r.TotalAmount, r.PaymentID or 0) for r in found.collect())

    changed = dict(BillingID=1, TotalAmount=Decimal(9), BillingDate=day(2, 20), LastModified=dt.datetime(2024, 2, 1))
    got = run([dict(BillingID=1), changed, dict(BillingID=2), dict(BillingID=3, BillingDate=day(1, 30)),
               dict(BillingID=4, BillingDate=day(1, 31))],
              [(1, 1, day(1, 31), Decimal(5)), (1, 1, day(1, 31), Decimal(5)), (2, 1, day(2, 1), Decimal(5)),
               (3, 5, day(1, 1), Decimal(5)), (4, None, day(1, 1), Decimal(5))])
    assert got == [(1, 50, 1), (2, 50, 0), (3, 50, 0)]
    # Bill 5 follows its payment; a payment of bill 2 made in time arrives late.
    got = run([dict(BillingID=5)], [(5, 2, day(1, 1), None)])
    assert got == [(1, 50, 1), (2, 50, 5), (3, 50, 0), (5, 50, 3)]
