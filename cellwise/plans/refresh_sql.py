"""Reference SQL (DuckDB) for the row counts the refresh jobs report."""

# Source table, qualified source name and bronze table, in landing order.
BRONZE = (
    ("customers", "dbo.Customers", "customers_bronze"),
    ("plans", "dbo.Plans", "plans_bronze"),
    ("subscriptions", "dbo.Subscriptions", "subscriptions_bronze"),
    ("billing", "dbo.Billing", "billing_bronze"),
    ("usage_data", "dbo.UsageData", "usage_data_bronze"),
    ("service_tickets", "dbo.CustomerServiceTickets", "customer_service_tickets_bronze"),
    ("device_inventory", "dbo.DeviceInventory", "device_inventory_bronze"),
    ("network_towers", "dbo.NetworkTowers", "network_towers_bronze"),
)
BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{q}' AS source_table, '{b}' AS bronze_table, count(*) AS rows_read, "
    f"count(*) AS rows_written FROM {t}" for t, q, b in BRONZE)
