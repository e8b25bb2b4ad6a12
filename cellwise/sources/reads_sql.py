"""Reference SQL (DuckDB) for source reads: a whole table and one month of bills."""

PARALLEL_SOURCE_READ_SQL = "SELECT * FROM usage_data"

SOURCE_QUERY_READ_SQL = """
SELECT BillingID, CustomerID, SubscriptionID, BillingDate, DueDate, TotalAmount, PaidAmount,
       PaymentStatus, PaymentMethod, timezone('UTC', LastModified) AS LastModified
FROM billing WHERE BillingDate >= DATE '2024-06-01' AND BillingDate < DATE '2024-07-01'
"""
