"""Reference SQL (DuckDB) for the operational reports."""

from cellwise.operators.cleansers_sql import (
    AS_OF, BILLING_COLUMNS, BILLING_KEEP, SILVER_CTES, TICKET_COLUMNS, TICKET_KEEP,
)
from cellwise.operators.sql_helpers import half_up_ratio, pct_of_counts


def _latest(table: str, key: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY LastModified DESC) AS rn FROM {table} "
            f"WHERE {key} IS NOT NULL) v WHERE rn = 1")


CURRENT_CTES = f"""
bills_cur AS (SELECT {BILLING_COLUMNS} FROM ({_latest("billing", "BillingID")}) b WHERE {BILLING_KEEP}),
tickets_cur AS (SELECT {TICKET_COLUMNS} FROM ({_latest("service_tickets", "TicketID")}) t WHERE {TICKET_KEEP}),
lines_cur AS ({_latest("subscriptions", "SubscriptionID")})
"""
WITH_ALL = SILVER_CTES + "," + CURRENT_CTES

REVENUE_BY_MONTH_SQL = WITH_ALL + f"""
SELECT CAST(date_trunc('month', BillingDate) AS DATE) AS BillingMonth, count(*) AS Bills,
       CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Billed,
       CAST(sum(PaidAmount) AS DECIMAL(20,2)) AS Collected,
       CAST(sum(OutstandingAmount) AS DECIMAL(20,2)) AS Outstanding,
       count(*) FILTER (WHERE IsOverdue) AS OverdueBills,
       {half_up_ratio("sum(PaidAmount) * 100 * 100", "sum(TotalAmount) * 100", 2, "DECIMAL(27,2)")}
         AS CollectionRate
FROM bills_cur GROUP BY 1
"""

OVERDUE_AGING_SQL = WITH_ALL + f"""
SELECT CASE WHEN DueDate IS NULL OR {AS_OF} - DueDate <= 0 THEN 'not yet due'
            WHEN {AS_OF} - DueDate <= 30 THEN '1-30'
            WHEN {AS_OF} - DueDate <= 60 THEN '31-60'
            WHEN {AS_OF} - DueDate <= 90 THEN '61-90' ELSE '90+' END AS AgingBucket,
       count(*) AS Bills, CAST(sum(OutstandingAmount) AS DECIMAL(20,2)) AS Outstanding,
       count(DISTINCT CustomerID) AS Customers
FROM bills_cur WHERE IsOverdue GROUP BY 1
"""

PLAN_SUBSCRIBER_COUNTS_SQL = WITH_ALL + """
SELECT p.PlanID, p.PlanName, coalesce(l.Lines, 0) AS Lines, coalesce(l.ActiveLines, 0) AS ActiveLines,
       coalesce(l.ActiveCustomers, 0) AS ActiveCustomers
FROM plans_s p LEFT JOIN (
  SELECT PlanID, count(*) AS Lines, count(*) FILTER (WHERE Status = 'Active') AS ActiveLines,
         count(DISTINCT CustomerID) FILTER (WHERE Status = 'Active') AS ActiveCustomers
  FROM lines_cur WHERE CustomerID IS NOT NULL AND PlanID IS NOT NULL GROUP BY PlanID) l
ON p.PlanID = l.PlanID
"""

CITY_COVERAGE_COUNTS_SQL = SILVER_CTES + """,
t AS (SELECT State, City, count(DISTINCT TowerID) AS Towers,
             count(DISTINCT TowerID) FILTER (WHERE IsOperational) AS OperationalTowers,
             count(DISTINCT TowerID) FILTER (WHERE Coverage5G) AS Towers5G
      FROM towers_s WHERE State IS NOT NULL AND City IS NOT NULL GROUP BY State, City),
c AS (SELECT State, City, count(DISTINCT CustomerID) AS Customers,
             count(DISTINCT CustomerID) FILTER (WHERE AccountStatus = 'Active') AS ActiveCustomers
      FROM customers_s WHERE State IS NOT NULL AND City IS NOT NULL GROUP BY State, City)
SELECT coalesce(t.State, c.State) AS State, coalesce(t.City, c.City) AS City,
       coalesce(Towers, 0) AS Towers, coalesce(OperationalTowers, 0) AS OperationalTowers,
       coalesce(Towers5G, 0) AS Towers5G, coalesce(Customers, 0) AS Customers,
       coalesce(ActiveCustomers, 0) AS ActiveCustomers
FROM t FULL OUTER JOIN c ON t.State = c.State AND t.City = c.City
"""

SLA_LIMIT = ("CASE Priority WHEN 'Critical' THEN 24 WHEN 'High' THEN 48 WHEN 'Medium' THEN 72 "
             "WHEN 'Low' THEN 168 END")

SLA_BREACHES_SQL = SILVER_CTES + f"""
SELECT TicketID, CustomerID, Priority, ResolutionTimeHours, CAST({SLA_LIMIT} AS INTEGER) AS LimitHours,
       coalesce(ResolutionTimeHours <= {SLA_LIMIT}, FALSE) AS MetSLA
FROM tickets_s WHERE IsClosed
"""

AGENT_WORKLOAD_SQL = WITH_ALL + """
SELECT AgentID, count(*) AS Tickets, count(*) FILTER (WHERE IsClosed) AS ClosedTickets,
       avg(CAST(ResolutionTimeHours AS DOUBLE)) FILTER (WHERE IsClosed) AS AvgResolutionHours,
       quantile_cont(CAST(ResolutionTimeHours AS DOUBLE), 0.5) FILTER (WHERE IsClosed)
         AS MedianResolutionHours
FROM tickets_cur WHERE AgentID IS NOT NULL GROUP BY AgentID
"""

DEVICE_UPGRADE_CANDIDATES_SQL = SILVER_CTES + f"""
SELECT DeviceID, CustomerID, Manufacturer, Model, CAST({AS_OF} - PurchaseDate AS INTEGER) AS DeviceAgeDays,
       coalesce({AS_OF} - WarrantyExpiration > 180, FALSE) AS HighPriority
FROM devices_s WHERE IsAssignedToCustomer AND {AS_OF} - PurchaseDate > 730
"""

PAYMENT_METHOD_MIX_BY_MONTH_SQL = WITH_ALL + f"""
SELECT BillingMonth, PaymentMethod, Bills, Billed, Collected,
       {half_up_ratio("Bills * 100", "sum(Bills) OVER (PARTITION BY BillingMonth)", 2, "DECIMAL(27,2)")}
         AS ShareOfBills
FROM (SELECT CAST(date_trunc('month', BillingDate) AS DATE) AS BillingMonth, PaymentMethod,
             count(*) AS Bills, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS Billed,
             CAST(sum(PaidAmount) AS DECIMAL(20,2)) AS Collected
      FROM bills_cur GROUP BY 1, 2) m
"""

_LIMITED = "coalesce(p.IsUnlimited = FALSE, FALSE)"
_OVER_DATA = f"{_LIMITED} AND p.DataAllowanceGB IS NOT NULL AND m.gb > p.DataAllowanceGB"
_OVER_VOICE = f"{_LIMITED} AND p.VoiceMinutes IS NOT NULL AND m.minutes > p.VoiceMinutes"

PLAN_OVERAGE_SUMMARY_SQL = WITH_ALL + f"""
, monthly AS (
  SELECT l.PlanID, u.CustomerID, CAST(date_trunc('month', u.UsageDate) AS DATE) AS UsageMonth,
         sum(u.DataUsedGB) AS gb, sum(u.VoiceMinutesUsed) AS minutes
  FROM usage_s u JOIN lines_cur l ON u.SubscriptionID = l.SubscriptionID
  WHERE l.PlanID IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.PlanID, p.PlanName, m.UsageMonth, count(*) AS Customers,
       count(*) FILTER (WHERE {_OVER_DATA}) AS OverAllowanceCustomers,
       CAST(sum(m.gb - p.DataAllowanceGB) FILTER (WHERE {_OVER_DATA}) AS DECIMAL(20,2)) AS ExcessDataGB,
       count(*) FILTER (WHERE {_OVER_VOICE}) AS OverVoiceAllowanceCustomers,
       CAST(sum(m.minutes - p.VoiceMinutes) FILTER (WHERE {_OVER_VOICE}) AS DECIMAL(20,2))
         AS ExcessVoiceMinutes
FROM monthly m JOIN plans_s p ON m.PlanID = p.PlanID
GROUP BY p.PlanID, p.PlanName, m.UsageMonth
"""

TICKET_REOPEN_RATE_SQL = f"""
WITH v AS (
  SELECT TicketID, LastModified, Status, IssueType FROM (
    SELECT *, row_number() OVER (PARTITION BY TicketID, LastModified) AS rn
    FROM service_tickets WHERE TicketID IS NOT NULL) d WHERE rn = 1),
f AS (
  SELECT TicketID, LastModified, IssueType,
         CASE WHEN coalesce(lag(coalesce(Status = 'Closed', FALSE)) OVER (PARTITION BY TicketID ORDER BY LastModified), FALSE)
              AND NOT coalesce(Status = 'Closed', FALSE) THEN 1 ELSE 0 END AS reopen
  FROM v),
t AS (
  SELECT TicketID, sum(reopen) OVER (PARTITION BY TicketID) AS reopens, IssueType,
         row_number() OVER (PARTITION BY TicketID ORDER BY LastModified DESC) AS latest
  FROM f)
SELECT IssueType, count(*) AS Tickets, count(*) FILTER (WHERE reopens > 0) AS ReopenedTickets,
       CAST(sum(reopens) AS BIGINT) AS Reopens,
       {pct_of_counts("count(*) FILTER (WHERE reopens > 0)", "count(*)")} AS ReopenRate
FROM t WHERE latest = 1 GROUP BY IssueType
"""

LINE_STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT SubscriptionID, timezone('UTC', LastModified) AS LastModified, Status FROM (
    SELECT *, row_number() OVER (PARTITION BY SubscriptionID, LastModified) AS rn
    FROM subscriptions WHERE SubscriptionID IS NOT NULL) d WHERE rn = 1),
c AS (
  SELECT LastModified, Status,
         lag(Status) OVER (PARTITION BY SubscriptionID ORDER BY LastModified) AS FromStatus,
         row_number() OVER (PARTITION BY SubscriptionID ORDER BY LastModified) AS n
  FROM v)
SELECT CAST(date_trunc('month', LastModified) AS DATE) AS ChangeMonth, FromStatus, Status AS ToStatus,
       count(*) AS Lines
FROM c WHERE n > 1 AND FromStatus IS DISTINCT FROM Status
GROUP BY 1, 2, 3
"""
