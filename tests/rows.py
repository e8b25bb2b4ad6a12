"""Build small raw source tables for tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cellwise.operators.cleansers import cleanser

RAW_SCHEMAS = {
    "customers": "CustomerID bigint, FirstName string, LastName string, Email string, PhoneNumber string, "
                 "DateOfBirth date, AccountStatus string, CustomerSince date, Address string, City string, "
                 "State string, ZipCode string, CreditScore int, LastModified timestamp",
    "plans": "PlanID bigint, PlanName string, PlanType string, MonthlyPrice decimal(10,2), "
             "DataAllowanceGB decimal(10,2), VoiceMinutes int, TextMessages int, IsUnlimited boolean",
    "subscriptions": "SubscriptionID bigint, CustomerID bigint, PlanID bigint, StartDate date, EndDate date, "
                     "Status string, AutoRenew boolean, LastModified timestamp",
    "billing": "BillingID bigint, CustomerID bigint, SubscriptionID bigint, BillingDate date, DueDate date, "
               "TotalAmount decimal(12,3), PaidAmount decimal(12,3), PaymentStatus string, "
               "PaymentMethod string, LastModified timestamp",
    "usage_data": "UsageID bigint, CustomerID bigint, SubscriptionID bigint, UsageDate date, DataUsedMB int, "
                  "VoiceMinutesUsed decimal(12,3), TextsSent int, RoamingCharges decimal(12,3)",
    "service_tickets": "TicketID bigint, CustomerID bigint, OpenedDate timestamp, ClosedDate timestamp, "
                       "IssueType string, Priority string, Status string, Resolution string, AgentID bigint, "
                       "Description string, LastModified timestamp",
    "device_inventory": "DeviceID bigint, CustomerID bigint, DeviceType string, Manufacturer string, "
                        "Model string, IMEI string, PurchaseDate date, WarrantyExpiration date, Status string",
    "network_towers": "TowerID bigint, TowerName string, Latitude double, Longitude double, City string, "
                      "State string, TowerType string, Status string, InstallationDate date, "
                      "Coverage5G boolean",
}

AS_OF = dt.date(2024, 2, 5)
RUN_TS = dt.datetime(2024, 2, 5)
TS = dt.datetime(2024, 1, 1)

DEFAULTS = {
    "customers": dict(CustomerID=1, FirstName="Ana", LastName="Test", Email="ana@example.com",
                      PhoneNumber="555-0100", DateOfBirth=dt.date(1990, 1, 1), AccountStatus="Active",
                      CustomerSince=dt.date(2020, 1, 1), Address="1 Main St", City="C0", State="S0",
                      ZipCode="10000", CreditScore=700, LastModified=TS),
    "plans": dict(PlanID=1, PlanName="Plan", PlanType="Postpaid", MonthlyPrice=Decimal("50.00"),
                  DataAllowanceGB=Decimal("10.00"), VoiceMinutes=1000, TextMessages=1000, IsUnlimited=False),
    "subscriptions": dict(SubscriptionID=10, CustomerID=1, PlanID=1, StartDate=dt.date(2023, 1, 1),
                          EndDate=None, Status="Active", AutoRenew=True, LastModified=TS),
    "billing": dict(BillingID=100, CustomerID=1, SubscriptionID=10, BillingDate=dt.date(2024, 1, 1),
                    DueDate=dt.date(2024, 1, 21), TotalAmount=Decimal("50.000"),
                    PaidAmount=Decimal("50.000"), PaymentStatus="Paid", PaymentMethod="Cash", LastModified=TS),
    "usage_data": dict(UsageID=1000, CustomerID=1, SubscriptionID=10, UsageDate=dt.date(2024, 2, 1),
                       DataUsedMB=1024, VoiceMinutesUsed=Decimal("10.000"), TextsSent=5,
                       RoamingCharges=Decimal("0.000")),
    "service_tickets": dict(TicketID=500, CustomerID=1, OpenedDate=dt.datetime(2024, 1, 10),
                            ClosedDate=dt.datetime(2024, 1, 10, 10), IssueType="Billing", Priority="Low",
                            Status="Closed", Resolution="Issue resolved", AgentID=7, Description="x",
                            LastModified=TS),
    "device_inventory": dict(DeviceID=900, CustomerID=1, DeviceType="Phone", Manufacturer="Acme",
                             Model="M1", IMEI="000000000000001", PurchaseDate=dt.date(2023, 6, 1),
                             WarrantyExpiration=dt.date(2025, 6, 1), Status="Active"),
    "network_towers": dict(TowerID=1, TowerName="T1", Latitude=25.0, Longitude=-120.0, City="C0", State="S0",
                           TowerType="Macro", Status="Active", InstallationDate=dt.date(2020, 1, 1),
                           Coverage5G=True),
}


def raw(spark, table: str, *rows: dict):
    """A raw table whose rows are the defaults overridden by each dict."""
    cols = [c.split(" ")[0] for c in RAW_SCHEMAS[table].split(", ")]
    data = [tuple({**DEFAULTS[table], **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS[table])


def empty(spark, table: str):
    return spark.createDataFrame([], RAW_SCHEMAS[table])


def silver(spark, table: str, *rows: dict, as_of: dt.date = AS_OF):
    df = raw(spark, table, *rows) if rows else empty(spark, table)
    return cleanser(table).clean(df, as_of)
