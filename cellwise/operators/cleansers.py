"""Silver cleansers: type, derive and validate one bronze table each.

Every cleanser is one projection over the bronze row followed by its drop
rules.  Derived columns read the raw input columns of the same projection
(for example ``OutstandingAmount`` subtracts the raw three-place amounts
before rounding), and rules test the projected values (``valid_data_used``
tests gigabytes after conversion).  Casts to ``DECIMAL(10,2)`` round half up.
The three lineage columns of the bronze row are carried last.

A cleanser never reorders, deduplicates, trims or case-folds: repeated rows
and every version of a key are kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.expressions import sql_date
from cellwise.functions.lineage import LINEAGE_COLUMNS
from cellwise.operators.quality import DROP, WARN, Rule, RuleSet, apply_drop_rules

DEC = "DECIMAL(10,2)"


@dataclass(frozen=True)
class Cleanser:
    source: str                               # descriptor name of the input
    silver_table: str
    comment: str
    columns: tuple[tuple[str, str], ...]      # (output column, SQL over raw columns)
    rules: RuleSet
    # Event-date column of a time series: stored tables are sorted by it
    # within each write task, so date filters skip row groups.
    sort_within: tuple[str, ...] = ()

    def project(self, bronze: DataFrame, as_of: dt.date | None = None) -> DataFrame:
        """Typed and derived columns plus lineage; no rows removed.

        Lineage columns are carried when the input has them (a bronze
        table); rows cleaned straight from a source or a current-state
        table carry none.
        """
        params = {"as_of": sql_date(as_of) if as_of is not None else "CURRENT_DATE()"}
        cols = [F.expr(expr.format(**params)).alias(name) for name, expr in self.columns]
        lineage = [c for c in LINEAGE_COLUMNS if c in bronze.columns]
        return bronze.select(*cols, *lineage)

    def clean(self, bronze: DataFrame, as_of: dt.date | None = None) -> DataFrame:
        """The silver table: projection, then the drop rules."""
        return apply_drop_rules(self.project(bronze, as_of), self.rules)

    @property
    def output_columns(self) -> list[str]:
        return [n for n, _ in self.columns] + list(LINEAGE_COLUMNS)


def _status_rule(name: str, column: str, values: tuple[str, ...]) -> Rule:
    listed = ", ".join(f"'{v}'" for v in values)
    return Rule(name, f"{column} IN ({listed})", WARN)


def _not_null(name: str, column: str) -> Rule:
    return Rule(name, f"{column} IS NOT NULL", DROP)


CUSTOMERS = Cleanser(
    "customers", "customers_silver",
    "Silver layer: Customers with an id and a usable e-mail address, in proper types",
    (("CustomerID", "CustomerID"), ("FirstName", "FirstName"), ("LastName", "LastName"),
     ("Email", "Email"), ("PhoneNumber", "PhoneNumber"),
     ("DateOfBirth", "CAST(DateOfBirth AS DATE)"), ("AccountStatus", "AccountStatus"),
     ("CustomerSince", "CAST(CustomerSince AS DATE)"), ("Address", "Address"),
     ("City", "City"), ("State", "State"), ("ZipCode", "ZipCode"),
     ("CreditScore", "CAST(CreditScore AS INT)")),
    RuleSet("Customers", (
        _not_null("valid_customer_id", "CustomerID"),
        Rule("valid_email", "Email IS NOT NULL AND Email LIKE '%@%'", DROP),
        # Account statuses the source may use.
        _status_rule("valid_account_status", "AccountStatus", ("Active", "Inactive", "Suspended")),
    )))

PLANS = Cleanser(
    "plans", "plans_silver",
    "Silver layer: Cleaned service plan catalogue with typed prices and allowances",
    (("PlanID", "PlanID"), ("PlanName", "PlanName"), ("PlanType", "PlanType"),
     ("MonthlyPrice", f"CAST(MonthlyPrice AS {DEC})"),
     ("DataAllowanceGB", f"CAST(DataAllowanceGB AS {DEC})"),
     ("VoiceMinutes", f"CAST(VoiceMinutes AS {DEC})"),
     ("TextMessages", f"CAST(TextMessages AS {DEC})"),
     ("IsUnlimited", "CAST(IsUnlimited AS BOOLEAN)")),
    RuleSet("Plans", (
        _not_null("valid_plan_id", "PlanID"),
        _not_null("valid_plan_name", "PlanName"),
        Rule("valid_monthly_price", "MonthlyPrice >= 0", WARN),
    )))

SUBSCRIPTIONS = Cleanser(
    "subscriptions", "subscriptions_silver",
    "Silver layer: Cleaned subscriptions linking customers to plans",
    (("SubscriptionID", "SubscriptionID"), ("CustomerID", "CustomerID"), ("PlanID", "PlanID"),
     ("StartDate", "CAST(StartDate AS DATE)"), ("EndDate", "CAST(EndDate AS DATE)"),
     ("Status", "Status"), ("AutoRenew", "CAST(AutoRenew AS BOOLEAN)")),
    RuleSet("Subscriptions", (
        _not_null("valid_subscription_id", "SubscriptionID"),
        _not_null("valid_customer_id", "CustomerID"),
        _not_null("valid_plan_id", "PlanID"),
        # Line statuses the source may use.
        _status_rule("valid_status", "Status", ("Active", "Inactive", "Suspended")),
    )))

BILLING = Cleanser(
    "billing", "billing_silver",
    "Silver layer: Cleaned bills with outstanding amounts and payment flags",
    (("BillingID", "BillingID"), ("CustomerID", "CustomerID"),
     ("SubscriptionID", "SubscriptionID"),
     ("BillingDate", "CAST(BillingDate AS DATE)"), ("DueDate", "CAST(DueDate AS DATE)"),
     ("TotalAmount", f"CAST(TotalAmount AS {DEC})"),
     ("PaidAmount", f"CAST(PaidAmount AS {DEC})"),
     ("PaymentStatus", "PaymentStatus"), ("PaymentMethod", "PaymentMethod"),
     ("OutstandingAmount", f"CAST(TotalAmount - PaidAmount AS {DEC})"),
     ("IsFullyPaid", "PaymentStatus <=> 'Paid'"),
     ("IsOverdue", "COALESCE(PaymentStatus = 'Overdue' OR "
                   "PaymentStatus <> 'Paid' AND DATEDIFF({as_of}, DueDate) > 0, FALSE)")),
    RuleSet("Billing", (
        _not_null("valid_billing_id", "BillingID"),
        _not_null("valid_customer_id", "CustomerID"),
        _not_null("valid_subscription_id", "SubscriptionID"),
        Rule("valid_total_amount", "TotalAmount >= 0", WARN),
        Rule("valid_paid_amount", "PaidAmount >= 0", WARN),
        # Payment statuses the source may use.
        _status_rule("valid_payment_status", "PaymentStatus",
                     ("Paid", "Pending", "Overdue", "Failed")),
    )), sort_within=("BillingDate",))

USAGE = Cleanser(
    "usage_data", "usage_data_silver",
    "Silver layer: Cleaned usage records in gigabytes with roaming flag",
    (("UsageID", "UsageID"), ("CustomerID", "CustomerID"),
     ("SubscriptionID", "SubscriptionID"), ("UsageDate", "CAST(UsageDate AS DATE)"),
     ("DataUsedGB", f"CAST(DataUsedMB / 1024.0 AS {DEC})"),
     ("VoiceMinutesUsed", f"CAST(VoiceMinutesUsed AS {DEC})"),
     ("TextsSent", "CAST(TextsSent AS INT)"),
     ("RoamingCharges", f"CAST(RoamingCharges AS {DEC})"),
     ("HasRoamingActivity", "CASE WHEN RoamingCharges > 0 THEN TRUE ELSE FALSE END")),
    RuleSet("UsageData", (
        _not_null("valid_usage_id", "UsageID"),
        _not_null("valid_customer_id", "CustomerID"),
        _not_null("valid_subscription_id", "SubscriptionID"),
        Rule("valid_data_used", "DataUsedGB >= 0", WARN),
        Rule("valid_voice_minutes", "VoiceMinutesUsed >= 0", WARN),
        Rule("valid_texts", "TextsSent >= 0", WARN),
    )), sort_within=("UsageDate",))

TICKETS = Cleanser(
    "service_tickets", "customer_service_tickets_silver",
    "Silver layer: Cleaned support tickets with resolution hours",
    (("TicketID", "TicketID"), ("CustomerID", "CustomerID"),
     ("OpenedDate", "CAST(OpenedDate AS TIMESTAMP)"),
     ("ClosedDate", "CAST(ClosedDate AS TIMESTAMP)"),
     ("IssueType", "IssueType"), ("Priority", "Priority"), ("Status", "Status"),
     ("Resolution", "Resolution"), ("AgentID", "AgentID"),
     ("ResolutionTimeHours",
      f"CAST((unix_timestamp(ClosedDate) - unix_timestamp(OpenedDate)) / 3600.0 AS {DEC})"),
     ("IsClosed", "CASE WHEN Status = 'Closed' THEN TRUE ELSE FALSE END")),
    RuleSet("CustomerServiceTickets", (
        _not_null("valid_ticket_id", "TicketID"),
        _not_null("valid_customer_id", "CustomerID"),
        # Ticket statuses and priorities the source may use.
        _status_rule("valid_status", "Status", ("Open", "Pending", "In Progress", "Closed")),
        _status_rule("valid_priority", "Priority", ("Low", "Medium", "High", "Critical")),
    )), sort_within=("OpenedDate",))

DEVICES = Cleanser(
    "device_inventory", "device_inventory_silver",
    "Silver layer: Cleaned device inventory with warranty and assignment flags",
    (("DeviceID", "DeviceID"), ("CustomerID", "CustomerID"), ("DeviceType", "DeviceType"),
     ("Manufacturer", "Manufacturer"), ("Model", "Model"), ("IMEI", "IMEI"),
     ("PurchaseDate", "CAST(PurchaseDate AS DATE)"),
     ("WarrantyExpiration", "CAST(WarrantyExpiration AS DATE)"),
     ("Status", "Status"),
     ("IsWarrantyExpired", "CASE WHEN WarrantyExpiration < {as_of} THEN TRUE ELSE FALSE END"),
     ("IsAssignedToCustomer", "CASE WHEN CustomerID IS NOT NULL THEN TRUE ELSE FALSE END")),
    RuleSet("DeviceInventory", (
        _not_null("valid_device_id", "DeviceID"),
        # Device statuses the source may use.
        _status_rule("valid_status", "Status", ("Active", "Inactive", "In Stock")),
    )))

TOWERS = Cleanser(
    "network_towers", "network_towers_silver",
    "Silver layer: Cleaned cell sites with coordinates and operational flag",
    (("TowerID", "TowerID"), ("TowerName", "TowerName"),
     ("Latitude", "CAST(Latitude AS DECIMAL(10,6))"),
     ("Longitude", "CAST(Longitude AS DECIMAL(10,6))"),
     ("City", "City"), ("State", "State"), ("TowerType", "TowerType"), ("Status", "Status"),
     ("InstallationDate", "CAST(InstallationDate AS DATE)"),
     ("Coverage5G", "CAST(Coverage5G AS BOOLEAN)"),
     ("IsOperational", "CASE WHEN Status = 'Active' THEN TRUE ELSE FALSE END")),
    RuleSet("NetworkTowers", (
        _not_null("valid_tower_id", "TowerID"),
        _not_null("valid_tower_name", "TowerName"),
        # Tower statuses the source may use.
        _status_rule("valid_status", "Status", ("Active", "Maintenance", "Planned")),
    )))

CLEANSERS: tuple[Cleanser, ...] = (
    CUSTOMERS, PLANS, SUBSCRIPTIONS, BILLING, USAGE, TICKETS, DEVICES, TOWERS)

_BY_SOURCE = {c.source: c for c in CLEANSERS}


def cleanser(source: str) -> Cleanser:
    return _BY_SOURCE[source]


# Column types of each silver table, in output order (lineage columns last).
SILVER_TYPES: dict[str, str] = {
    "customers": "CustomerID bigint, FirstName string, LastName string, Email string, "
                 "PhoneNumber string, DateOfBirth date, AccountStatus string, CustomerSince date, "
                 "Address string, City string, State string, ZipCode string, CreditScore int",
    "plans": "PlanID bigint, PlanName string, PlanType string, MonthlyPrice decimal(10,2), "
             "DataAllowanceGB decimal(10,2), VoiceMinutes decimal(10,2), "
             "TextMessages decimal(10,2), IsUnlimited boolean",
    "subscriptions": "SubscriptionID bigint, CustomerID bigint, PlanID bigint, StartDate date, "
                     "EndDate date, Status string, AutoRenew boolean",
    "billing": "BillingID bigint, CustomerID bigint, SubscriptionID bigint, BillingDate date, "
               "DueDate date, TotalAmount decimal(10,2), PaidAmount decimal(10,2), "
               "PaymentStatus string, PaymentMethod string, OutstandingAmount decimal(10,2), "
               "IsFullyPaid boolean, IsOverdue boolean",
    "usage_data": "UsageID bigint, CustomerID bigint, SubscriptionID bigint, UsageDate date, "
                  "DataUsedGB decimal(10,2), VoiceMinutesUsed decimal(10,2), TextsSent int, "
                  "RoamingCharges decimal(10,2), HasRoamingActivity boolean",
    "service_tickets": "TicketID bigint, CustomerID bigint, OpenedDate timestamp, "
                       "ClosedDate timestamp, IssueType string, Priority string, Status string, "
                       "Resolution string, AgentID bigint, ResolutionTimeHours decimal(10,2), "
                       "IsClosed boolean",
    "device_inventory": "DeviceID bigint, CustomerID bigint, DeviceType string, "
                        "Manufacturer string, Model string, IMEI string, PurchaseDate date, "
                        "WarrantyExpiration date, Status string, IsWarrantyExpired boolean, "
                        "IsAssignedToCustomer boolean",
    "network_towers": "TowerID bigint, TowerName string, Latitude decimal(10,6), "
                      "Longitude decimal(10,6), City string, State string, TowerType string, "
                      "Status string, InstallationDate date, Coverage5G boolean, "
                      "IsOperational boolean",
}
LINEAGE_TYPES = "_ingestion_timestamp timestamp, _source_system string, _source_table string"

# Silver columns derived from other source columns; the source column each
# one converts, if any, and that column's expected type.
DERIVED_FROM: dict[str, tuple[str, str] | None] = {
    "OutstandingAmount": None, "IsFullyPaid": None, "IsOverdue": None,
    "DataUsedGB": ("DataUsedMB", "int"), "HasRoamingActivity": None,
    "ResolutionTimeHours": None, "IsClosed": None, "IsWarrantyExpired": None,
    "IsAssignedToCustomer": None, "IsOperational": None,
}


def source_columns_read(source: str) -> list[tuple[str, str]]:
    """Source columns a cleanser reads, with the type each is converted to."""
    out = []
    for column, dtype in (tuple(p.strip().split(" ", 1)) for p in SILVER_TYPES[source].split(", ")):
        if column in DERIVED_FROM:
            if DERIVED_FROM[column] is not None:
                out.append(DERIVED_FROM[column])
        else:
            out.append((column, dtype))
    return out
