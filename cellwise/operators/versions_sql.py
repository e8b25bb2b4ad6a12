"""Reference SQL (DuckDB) for current state, change history and exact dedup."""

CUSTOMER_COLUMNS = ("CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, AccountStatus, "
                    "CustomerSince, Address, City, State, ZipCode, CreditScore")
SUBSCRIPTION_COLUMNS = "SubscriptionID, CustomerID, PlanID, StartDate, EndDate, Status, AutoRenew"
BILLING_RAW_COLUMNS = ("BillingID, CustomerID, SubscriptionID, BillingDate, DueDate, TotalAmount, "
                       "PaidAmount, PaymentStatus, PaymentMethod")
TICKET_RAW_COLUMNS = ("TicketID, CustomerID, timezone('UTC', OpenedDate) AS OpenedDate, "
                      "timezone('UTC', ClosedDate) AS ClosedDate, IssueType, Priority, Status, "
                      "Resolution, AgentID, Description")


def latest(table: str, key: str, columns: str) -> str:
    """The latest version of each non-NULL key, timestamps as UTC wall time."""
    return f"""
SELECT {columns}, timezone('UTC', LastModified) AS LastModified FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY LastModified DESC) AS rn
  FROM {table} WHERE {key} IS NOT NULL) v
WHERE rn = 1
"""


CUSTOMERS_CURRENT_SQL = latest("customers", "CustomerID", CUSTOMER_COLUMNS)
SUBSCRIPTIONS_CURRENT_SQL = latest("subscriptions", "SubscriptionID", SUBSCRIPTION_COLUMNS)
BILLING_CURRENT_SQL = latest("billing", "BillingID", BILLING_RAW_COLUMNS)
TICKETS_CURRENT_SQL = latest("service_tickets", "TicketID", TICKET_RAW_COLUMNS)

CUSTOMER_HISTORY_SQL = f"""
SELECT {CUSTOMER_COLUMNS}, LastModified, LastModified AS ValidFrom,
       lead(LastModified) OVER (PARTITION BY CustomerID ORDER BY LastModified) AS ValidTo,
       lead(LastModified) OVER (PARTITION BY CustomerID ORDER BY LastModified) IS NULL AS IsCurrent
FROM (SELECT {CUSTOMER_COLUMNS}, timezone('UTC', LastModified) AS LastModified FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID, LastModified) AS rn
        FROM customers WHERE CustomerID IS NOT NULL) d WHERE rn = 1) v
"""

USAGE_DEDUP_SQL = "SELECT DISTINCT * FROM usage_data"
