"""Reference SQL (DuckDB dialect) for the silver tables.

Each statement runs over the raw source tables registered as views under
their own names, with the business date 2024-07-01, the refresh time
2024-07-01 00:00:00 and the source label ``sql_warehouse``.  Decimal
rounding is half up; where DuckDB would divide in floating point the
statements use integer arithmetic instead.  They serve as independent
checks of the cleansers.
"""

AS_OF = "DATE '2024-07-01'"
RUN_TS = "TIMESTAMP '2024-07-01 00:00:00'"
LABEL = "'sql_warehouse'"


def lineage(source_table: str) -> str:
    return (f"{RUN_TS} AS _ingestion_timestamp, {LABEL} AS _source_system, "
            f"'{source_table}' AS _source_table")


# Megabytes to gigabytes, half up to two places, with integers only.
MB_TO_GB = ("CAST(CAST(sign(DataUsedMB) * ((2 * abs(CAST(DataUsedMB AS BIGINT)) * 100 + 1024) "
            "// 2048) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))")
# Whole seconds between open and close, as hours half up to two places.
SECONDS = "(epoch_us(ClosedDate) // 1000000 - epoch_us(OpenedDate) // 1000000)"
HOURS = (f"CAST(CAST(sign({SECONDS}) * ((2 * abs({SECONDS}) * 100 + 3600) // 7200) "
         "AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))")

CUSTOMERS_SILVER_SELECT = """
SELECT CustomerID, FirstName, LastName, Email, PhoneNumber, CAST(DateOfBirth AS DATE) AS DateOfBirth,
       AccountStatus, CAST(CustomerSince AS DATE) AS CustomerSince, Address, City, State, ZipCode,
       CAST(CreditScore AS INTEGER) AS CreditScore, {lineage}
FROM customers
WHERE CustomerID IS NOT NULL AND Email IS NOT NULL AND Email LIKE '%@%'
""".format(lineage=lineage("dbo.Customers"))

PLANS_SILVER_SELECT = """
SELECT PlanID, PlanName, PlanType, CAST(MonthlyPrice AS DECIMAL(10,2)) AS MonthlyPrice,
       CAST(DataAllowanceGB AS DECIMAL(10,2)) AS DataAllowanceGB,
       CAST(VoiceMinutes AS DECIMAL(10,2)) AS VoiceMinutes,
       CAST(TextMessages AS DECIMAL(10,2)) AS TextMessages,
       CAST(IsUnlimited AS BOOLEAN) AS IsUnlimited, {lineage}
FROM plans
WHERE PlanID IS NOT NULL AND PlanName IS NOT NULL
""".format(lineage=lineage("dbo.Plans"))

SUBSCRIPTIONS_SILVER_SELECT = """
SELECT SubscriptionID, CustomerID, PlanID, CAST(StartDate AS DATE) AS StartDate,
       CAST(EndDate AS DATE) AS EndDate, Status, CAST(AutoRenew AS BOOLEAN) AS AutoRenew, {lineage}
FROM subscriptions
WHERE SubscriptionID IS NOT NULL AND CustomerID IS NOT NULL AND PlanID IS NOT NULL
""".format(lineage=lineage("dbo.Subscriptions"))

BILLING_COLUMNS = """BillingID, CustomerID, SubscriptionID, CAST(BillingDate AS DATE) AS BillingDate,
       CAST(DueDate AS DATE) AS DueDate, CAST(TotalAmount AS DECIMAL(10,2)) AS TotalAmount,
       CAST(PaidAmount AS DECIMAL(10,2)) AS PaidAmount, PaymentStatus, PaymentMethod,
       CAST(TotalAmount - PaidAmount AS DECIMAL(10,2)) AS OutstandingAmount,
       CASE WHEN PaymentStatus = 'Paid' THEN TRUE ELSE FALSE END AS IsFullyPaid,
       CASE WHEN PaymentStatus = 'Overdue' OR (DueDate < {as_of} AND PaymentStatus <> 'Paid')
            THEN TRUE ELSE FALSE END AS IsOverdue""".format(as_of=AS_OF)
BILLING_KEEP = "BillingID IS NOT NULL AND CustomerID IS NOT NULL AND SubscriptionID IS NOT NULL"

BILLING_SILVER_SELECT = f"""
SELECT {BILLING_COLUMNS}, {lineage("dbo.Billing")}
FROM billing
WHERE {BILLING_KEEP}
"""

USAGE_SILVER_SELECT = f"""
SELECT UsageID, CustomerID, SubscriptionID, CAST(UsageDate AS DATE) AS UsageDate,
       {MB_TO_GB} AS DataUsedGB, CAST(VoiceMinutesUsed AS DECIMAL(10,2)) AS VoiceMinutesUsed,
       CAST(TextsSent AS INTEGER) AS TextsSent, CAST(RoamingCharges AS DECIMAL(10,2)) AS RoamingCharges,
       CASE WHEN RoamingCharges > 0 THEN TRUE ELSE FALSE END AS HasRoamingActivity,
       {lineage("dbo.UsageData")}
FROM usage_data
WHERE UsageID IS NOT NULL AND CustomerID IS NOT NULL AND SubscriptionID IS NOT NULL
"""

TICKET_COLUMNS = f"""TicketID, CustomerID, timezone('UTC', OpenedDate) AS OpenedDate,
       timezone('UTC', ClosedDate) AS ClosedDate, IssueType, Priority, Status, Resolution, AgentID,
       {HOURS} AS ResolutionTimeHours,
       CASE WHEN Status = 'Closed' THEN TRUE ELSE FALSE END AS IsClosed"""
TICKET_KEEP = "TicketID IS NOT NULL AND CustomerID IS NOT NULL"

SERVICE_TICKETS_SILVER_SELECT = f"""
SELECT {TICKET_COLUMNS}, {lineage("dbo.CustomerServiceTickets")}
FROM service_tickets
WHERE {TICKET_KEEP}
"""

DEVICE_INVENTORY_SILVER_SELECT = f"""
SELECT DeviceID, CustomerID, DeviceType, Manufacturer, Model, IMEI,
       CAST(PurchaseDate AS DATE) AS PurchaseDate, CAST(WarrantyExpiration AS DATE) AS WarrantyExpiration,
       Status, CASE WHEN WarrantyExpiration < {AS_OF} THEN TRUE ELSE FALSE END AS IsWarrantyExpired,
       CASE WHEN CustomerID IS NOT NULL THEN TRUE ELSE FALSE END AS IsAssignedToCustomer,
       {lineage("dbo.DeviceInventory")}
FROM device_inventory
WHERE DeviceID IS NOT NULL
"""

NETWORK_TOWERS_SILVER_SELECT = f"""
SELECT TowerID, TowerName, CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(10,6)) AS Latitude,
       CAST(CAST(Longitude AS VARCHAR) AS DECIMAL(10,6)) AS Longitude, City, State, TowerType, Status,
       CAST(InstallationDate AS DATE) AS InstallationDate, CAST(Coverage5G AS BOOLEAN) AS Coverage5G,
       CASE WHEN Status = 'Active' THEN TRUE ELSE FALSE END AS IsOperational,
       {lineage("dbo.NetworkTowers")}
FROM network_towers
WHERE TowerID IS NOT NULL AND TowerName IS NOT NULL
"""

CUSTOMERS_SILVER_SQL = CUSTOMERS_SILVER_SELECT
PLANS_SILVER_SQL = PLANS_SILVER_SELECT
SUBSCRIPTIONS_SILVER_SQL = SUBSCRIPTIONS_SILVER_SELECT
BILLING_SILVER_SQL = BILLING_SILVER_SELECT
USAGE_DATA_SILVER_SQL = USAGE_SILVER_SELECT
SERVICE_TICKETS_SILVER_SQL = SERVICE_TICKETS_SILVER_SELECT
DEVICE_INVENTORY_SILVER_SQL = DEVICE_INVENTORY_SILVER_SELECT
NETWORK_TOWERS_SILVER_SQL = NETWORK_TOWERS_SILVER_SELECT

# All eight silver tables as common table expressions, for the marts' checks.
SILVER_CTES = f"""
WITH customers_s AS ({CUSTOMERS_SILVER_SELECT}),
plans_s AS ({PLANS_SILVER_SELECT}),
subscriptions_s AS ({SUBSCRIPTIONS_SILVER_SELECT}),
billing_s AS ({BILLING_SILVER_SELECT}),
usage_s AS ({USAGE_SILVER_SELECT}),
tickets_s AS ({SERVICE_TICKETS_SILVER_SELECT}),
devices_s AS ({DEVICE_INVENTORY_SILVER_SELECT}),
towers_s AS ({NETWORK_TOWERS_SILVER_SELECT})
"""


# Projections of every input row (nothing dropped), rules over them, and the
# drop rules, per dataset: the reference for rule metrics and rejected rows.
PROJECTIONS = {
    "Customers": ("customers", "CustomerID", CUSTOMERS_SILVER_SELECT.split("WHERE")[0]),
    "Plans": ("plans", "PlanID", PLANS_SILVER_SELECT.split("WHERE")[0]),
    "Subscriptions": ("subscriptions", "SubscriptionID", SUBSCRIPTIONS_SILVER_SELECT.split("WHERE")[0]),
    "Billing": ("billing", "BillingID", BILLING_SILVER_SELECT.split("WHERE")[0]),
    "UsageData": ("usage_data", "UsageID", USAGE_SILVER_SELECT.split("WHERE")[0]),
    "CustomerServiceTickets": ("service_tickets", "TicketID",
                               SERVICE_TICKETS_SILVER_SELECT.split("WHERE")[0]),
    "DeviceInventory": ("device_inventory", "DeviceID", DEVICE_INVENTORY_SILVER_SELECT.split("WHERE")[0]),
    "NetworkTowers": ("network_towers", "TowerID", NETWORK_TOWERS_SILVER_SELECT.split("WHERE")[0]),
}

# (dataset, rule, action, predicate) for all 31 rules, in listed order.
RULES = (
    ("Customers", "valid_customer_id", "drop", "CustomerID IS NOT NULL"),
    ("Customers", "valid_email", "drop", "Email IS NOT NULL AND Email LIKE '%@%'"),
    ("Customers", "valid_account_status", "warn", "AccountStatus IN ('Active', 'Inactive', 'Suspended')"),
    ("Plans", "valid_plan_id", "drop", "PlanID IS NOT NULL"),
    ("Plans", "valid_plan_name", "drop", "PlanName IS NOT NULL"),
    ("Plans", "valid_monthly_price", "warn", "MonthlyPrice >= 0"),
    ("Subscriptions", "valid_subscription_id", "drop", "SubscriptionID IS NOT NULL"),
    ("Subscriptions", "valid_customer_id", "drop", "CustomerID IS NOT NULL"),
    ("Subscriptions", "valid_plan_id", "drop", "PlanID IS NOT NULL"),
    ("Subscriptions", "valid_status", "warn", "Status IN ('Active', 'Inactive', 'Suspended')"),
    ("Billing", "valid_billing_id", "drop", "BillingID IS NOT NULL"),
    ("Billing", "valid_customer_id", "drop", "CustomerID IS NOT NULL"),
    ("Billing", "valid_subscription_id", "drop", "SubscriptionID IS NOT NULL"),
    ("Billing", "valid_total_amount", "warn", "TotalAmount >= 0"),
    ("Billing", "valid_paid_amount", "warn", "PaidAmount >= 0"),
    ("Billing", "valid_payment_status", "warn", "PaymentStatus IN ('Paid', 'Pending', 'Overdue', 'Failed')"),
    ("UsageData", "valid_usage_id", "drop", "UsageID IS NOT NULL"),
    ("UsageData", "valid_customer_id", "drop", "CustomerID IS NOT NULL"),
    ("UsageData", "valid_subscription_id", "drop", "SubscriptionID IS NOT NULL"),
    ("UsageData", "valid_data_used", "warn", "DataUsedGB >= 0"),
    ("UsageData", "valid_voice_minutes", "warn", "VoiceMinutesUsed >= 0"),
    ("UsageData", "valid_texts", "warn", "TextsSent >= 0"),
    ("CustomerServiceTickets", "valid_ticket_id", "drop", "TicketID IS NOT NULL"),
    ("CustomerServiceTickets", "valid_customer_id", "drop", "CustomerID IS NOT NULL"),
    ("CustomerServiceTickets", "valid_status", "warn", "Status IN ('Open', 'Pending', 'In Progress', 'Closed')"),
    ("CustomerServiceTickets", "valid_priority", "warn", "Priority IN ('Low', 'Medium', 'High', 'Critical')"),
    ("DeviceInventory", "valid_device_id", "drop", "DeviceID IS NOT NULL"),
    ("DeviceInventory", "valid_status", "warn", "Status IN ('Active', 'Inactive', 'In Stock')"),
    ("NetworkTowers", "valid_tower_id", "drop", "TowerID IS NOT NULL"),
    ("NetworkTowers", "valid_tower_name", "drop", "TowerName IS NOT NULL"),
    ("NetworkTowers", "valid_status", "warn", "Status IN ('Active', 'Maintenance', 'Planned')"),
)


def _metrics(dataset: str) -> str:
    _, _, projection = PROJECTIONS[dataset]
    parts = [f"SELECT '{dataset}' AS dataset, '{r}' AS rule, '{a}' AS action, "
             f"count(*) FILTER (WHERE coalesce({p}, FALSE)) AS passed, "
             f"count(*) FILTER (WHERE NOT coalesce({p}, FALSE)) AS failed FROM p_{dataset}"
             for d, r, a, p in RULES if d == dataset]
    return " UNION ALL ".join(parts)


_PROJECTED = ",\n".join(f"p_{d} AS ({proj})" for d, (_, _, proj) in PROJECTIONS.items())

EXPECTATION_METRICS_SQL = f"WITH {_PROJECTED}\n" + "\nUNION ALL\n".join(
    _metrics(d) for d in PROJECTIONS)


def _rejected(dataset: str) -> str:
    _, key, _ = PROJECTIONS[dataset]
    drops = [(r, p) for d, r, a, p in RULES if d == dataset and a == "drop"]
    failed = ", ".join(f"CASE WHEN NOT coalesce({p}, FALSE) THEN '{r}' END" for r, p in drops)
    keep = " AND ".join(f"coalesce({p}, FALSE)" for _, p in drops)
    return (f"SELECT '{dataset}' AS dataset, CAST({key} AS BIGINT) AS record_id, "
            f"concat_ws(', ', {failed}) AS failed_rules FROM p_{dataset} WHERE NOT ({keep})")


REJECTED_ROWS_SQL = f"WITH {_PROJECTED}\n" + "\nUNION ALL\n".join(_rejected(d) for d in PROJECTIONS)


def _silver_counts(dataset: str) -> str:
    drops = " AND ".join(f"coalesce({p}, FALSE)" for d, _, a, p in RULES if d == dataset and a == "drop")
    warns = " AND ".join(f"coalesce({p}, FALSE)" for d, _, a, p in RULES if d == dataset and a == "warn")
    return (f"SELECT '{dataset}' AS dataset, count(*) AS rows_in, "
            f"count(*) FILTER (WHERE {drops}) AS rows_kept, "
            f"count(*) FILTER (WHERE NOT ({drops})) AS rows_dropped, "
            f"count(*) FILTER (WHERE ({drops}) AND NOT ({warns})) AS warned_rows FROM p_{dataset}")


SILVER_REFRESH_SQL = f"WITH {_PROJECTED}\n" + "\nUNION ALL\n".join(
    _silver_counts(d) for d in PROJECTIONS)
