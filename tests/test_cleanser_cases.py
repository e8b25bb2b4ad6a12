"""Hand-computed cleanser and rule cases, including odd rows."""

import datetime as dt
from decimal import Decimal

from cellwise.operators.cleansers import BILLING, CUSTOMERS, TICKETS, USAGE, cleanser
from cellwise.operators.quality import expectation_counts, rejected_rows
from tests.rows import AS_OF, raw


def test_email_drop_rule_keeps_only_plausible_addresses(spark):
    df = raw(spark, "customers", {"CustomerID": 1, "Email": None}, {"CustomerID": 2, "Email": "nobody"},
             {"CustomerID": 3, "Email": "@"}, {"CustomerID": None, "Email": "x@y"})
    kept = CUSTOMERS.clean(df, AS_OF).select("CustomerID").collect()
    assert [r.CustomerID for r in kept] == [3]


def test_warn_rule_keeps_rows_and_counts_violations(spark):
    df = raw(spark, "customers", {"CustomerID": 1, "AccountStatus": "Unknown"},
             {"CustomerID": 2, "AccountStatus": "active"}, {"CustomerID": 3, "AccountStatus": None},
             {"CustomerID": 3, "AccountStatus": "Active"})
    assert CUSTOMERS.clean(df, AS_OF).count() == 4
    counts = {r.rule: (r.passed, r.failed)
              for r in expectation_counts(CUSTOMERS.project(df, AS_OF), CUSTOMERS.rules).collect()}
    assert counts["valid_account_status"] == (1, 3)
    assert counts["valid_customer_id"] == (4, 0)


def test_overdue_flag_cases(spark):
    yesterday, today = AS_OF - dt.timedelta(days=1), AS_OF
    df = raw(spark, "billing",
             {"BillingID": 1, "PaymentStatus": "Pending", "DueDate": yesterday},
             {"BillingID": 2, "PaymentStatus": "Pending", "DueDate": today},
             {"BillingID": 3, "PaymentStatus": None, "DueDate": yesterday},
             {"BillingID": 4, "PaymentStatus": "Overdue", "DueDate": None})
    got = {r.BillingID: (r.IsOverdue, r.IsFullyPaid) for r in BILLING.clean(df, AS_OF).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (False, False), 4: (True, False)}


def test_outstanding_amount_uses_raw_amounts(spark):
    df = raw(spark, "billing", {"TotalAmount": Decimal("10.004"), "PaidAmount": Decimal("0.005")})
    r = BILLING.clean(df, AS_OF).first()
    assert (r.TotalAmount, r.PaidAmount, r.OutstandingAmount) == (
        Decimal("10.00"), Decimal("0.01"), Decimal("10.00"))


def test_usage_gigabytes_and_roaming(spark):
    df = raw(spark, "usage_data", {"UsageID": 1, "DataUsedMB": 128}, {"UsageID": 2, "DataUsedMB": 5},
             {"UsageID": 3, "DataUsedMB": -1, "RoamingCharges": Decimal("0.004")},
             {"UsageID": 4, "DataUsedMB": None, "RoamingCharges": None})
    got = {r.UsageID: (r.DataUsedGB, r.RoamingCharges, r.HasRoamingActivity)
           for r in USAGE.clean(df).collect()}
    assert got[1][0] == Decimal("0.13") and got[2][0] == Decimal("0.00")
    assert got[3] == (Decimal("0.00"), Decimal("0.00"), True)
    assert got[4] == (None, None, False)
    counts = {r.rule: r.failed for r in expectation_counts(USAGE.project(df), USAGE.rules).collect()}
    assert counts["valid_data_used"] == 1  # only the NULL measure fails; -1 MB rounds to 0.00


def test_ticket_hours(spark):
    opened = dt.datetime(2024, 1, 1, 8, 0, 0)
    df = raw(spark, "service_tickets",
             {"TicketID": 1, "OpenedDate": opened, "ClosedDate": opened + dt.timedelta(seconds=3618)},
             {"TicketID": 2, "Status": "Closed", "ClosedDate": None},
             {"TicketID": 3, "OpenedDate": opened, "ClosedDate": opened - dt.timedelta(hours=2)})
    got = {r.TicketID: (r.ResolutionTimeHours, r.IsClosed) for r in TICKETS.clean(df).collect()}
    assert got == {1: (Decimal("1.01"), True), 2: (None, True), 3: (Decimal("-2.00"), True)}


def test_warranty_flag(spark):
    df = raw(spark, "device_inventory",
             {"DeviceID": 1, "WarrantyExpiration": AS_OF - dt.timedelta(days=1)},
             {"DeviceID": 2, "WarrantyExpiration": AS_OF},
             {"DeviceID": 3, "WarrantyExpiration": None, "CustomerID": None})
    got = {r.DeviceID: (r.IsWarrantyExpired, r.IsAssignedToCustomer)
           for r in cleanser("device_inventory").clean(df, AS_OF).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, False)}


def test_rejected_rows_name_failed_rules_in_order(spark):
    df = raw(spark, "subscriptions", {"SubscriptionID": None, "CustomerID": None},
             {"SubscriptionID": 5, "PlanID": None}, {"SubscriptionID": 6})
    c = cleanser("subscriptions")
    got = sorted((r.record_id or -1, r.failed_rules)
                 for r in rejected_rows(c.project(df), c.rules, "SubscriptionID").collect())
    assert got == [(-1, "valid_subscription_id, valid_customer_id"), (5, "valid_plan_id")]
    assert c.clean(df).count() + len(got) == df.count()


def test_repeated_rows_and_keys_are_all_kept(spark):
    row = {"CustomerID": 7}
    df = raw(spark, "customers", row, row, {"CustomerID": 7, "City": "C1"})
    assert CUSTOMERS.clean(df, AS_OF).count() == 3


def test_reopened_tickets(spark):
    from cellwise.operators.reports import ticket_reopen_rate
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    df = raw(spark, "service_tickets",
             {"TicketID": 1, "Status": "Closed", "LastModified": t[0], "IssueType": "A"},
             {"TicketID": 1, "Status": "Open", "LastModified": t[1], "IssueType": "A"},
             {"TicketID": 1, "Status": "Closed", "LastModified": t[2], "IssueType": "B"},
             {"TicketID": 1, "Status": None, "LastModified": t[3], "IssueType": "B"},
             {"TicketID": 2, "Status": "Open", "LastModified": t[0], "IssueType": "B"},
             {"TicketID": 2, "Status": "Closed", "LastModified": t[1], "IssueType": "B"},
             {"TicketID": 2, "Status": "Closed", "LastModified": t[1], "IssueType": "B"},
             {"TicketID": None, "Status": "Open", "LastModified": t[4]})
    got = {r.IssueType: (r.Tickets, r.ReopenedTickets, r.Reopens, r.ReopenRate)
           for r in ticket_reopen_rate(df).collect()}
    assert got == {"B": (2, 1, 2, Decimal("50.00"))}


def test_line_status_transitions(spark):
    from cellwise.operators.reports import line_status_transitions
    t = [dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 2, 9), dt.datetime(2024, 3, 1)]
    df = raw(spark, "subscriptions",
             {"SubscriptionID": 1, "Status": "Active", "LastModified": t[0]},
             {"SubscriptionID": 1, "Status": "Suspended", "LastModified": t[1]},
             {"SubscriptionID": 1, "Status": "Suspended", "LastModified": t[2]},
             {"SubscriptionID": 1, "Status": None, "LastModified": t[3]},
             {"SubscriptionID": 2, "Status": "Active", "LastModified": t[0]},
             {"SubscriptionID": 2, "Status": "Active", "LastModified": t[0]},
             {"SubscriptionID": 2, "Status": "Suspended", "LastModified": t[2]})
    got = {(r.ChangeMonth, r.FromStatus, r.ToStatus): r.Lines for r in line_status_transitions(df).collect()}
    assert got == {(dt.date(2024, 2, 1), "Active", "Suspended"): 2, (dt.date(2024, 3, 1), "Suspended", None): 1}
