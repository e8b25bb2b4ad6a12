"""Reference SQL (DuckDB) for the raw-table profiles."""

# Key (first) column and all columns of each raw table.
RAW_TABLES = {
    "customers": ("CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, AccountStatus, "
                  "CustomerSince, Address, City, State, ZipCode, CreditScore, LastModified"),
    "plans": ("PlanID, PlanName, PlanType, MonthlyPrice, DataAllowanceGB, VoiceMinutes, "
              "TextMessages, IsUnlimited"),
    "subscriptions": ("SubscriptionID, CustomerID, PlanID, StartDate, EndDate, Status, AutoRenew, "
                      "LastModified"),
    "billing": ("BillingID, CustomerID, SubscriptionID, BillingDate, DueDate, TotalAmount, PaidAmount, "
                "PaymentStatus, PaymentMethod, LastModified"),
    "usage_data": ("UsageID, CustomerID, SubscriptionID, UsageDate, DataUsedMB, VoiceMinutesUsed, "
                   "TextsSent, RoamingCharges"),
    "service_tickets": ("TicketID, CustomerID, OpenedDate, ClosedDate, IssueType, Priority, Status, "
                        "Resolution, AgentID, Description, LastModified"),
    "device_inventory": ("DeviceID, CustomerID, DeviceType, Manufacturer, Model, IMEI, PurchaseDate, "
                         "WarrantyExpiration, Status"),
    "network_towers": ("TowerID, TowerName, Latitude, Longitude, City, State, TowerType, Status, "
                       "InstallationDate, Coverage5G"),
}


def _columns(table: str) -> list[str]:
    return [c.strip() for c in RAW_TABLES[table].split(",")]


def _key_profile(table: str) -> str:
    key = _columns(table)[0]
    return f"""SELECT '{table}' AS table_name, count(*) AS Rows,
  count(*) FILTER (WHERE {key} IS NULL) AS NullKeys, count(DISTINCT {key}) AS DistinctKeys,
  (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                         GROUP BY {key} HAVING count(*) > 1) r) AS RepeatedKeys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS ExactRepeats
FROM {table}"""


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(_key_profile(t) for t in RAW_TABLES)


def _column_profile(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS Rows, "
            f"count(*) - count({column}) AS Nulls, count(DISTINCT {column}) AS DistinctValues, "
            f"CAST(count(*) - count({column}) AS DOUBLE) / count(*) AS NullFraction FROM {table}")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile(t, c) for t in RAW_TABLES for c in _columns(t))

# Child table and column, parent table and column of each reference.
REFERENCES = (
    ("subscriptions", "CustomerID", "customers", "CustomerID"),
    ("billing", "CustomerID", "customers", "CustomerID"),
    ("usage_data", "CustomerID", "customers", "CustomerID"),
    ("service_tickets", "CustomerID", "customers", "CustomerID"),
    ("device_inventory", "CustomerID", "customers", "CustomerID"),
    ("subscriptions", "PlanID", "plans", "PlanID"),
    ("billing", "SubscriptionID", "subscriptions", "SubscriptionID"),
    ("usage_data", "SubscriptionID", "subscriptions", "SubscriptionID"),
)

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS relationship, count(*) AS OrphanRows, count(DISTINCT {cc}) AS OrphanKeys "
    f"FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN "
    f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in REFERENCES)
