"""Reference SQL (DuckDB) for the final results of the streaming jobs.

A stream's final result must equal the batch computation over the whole
table, whatever the arrival order and micro-batch split.
"""

from cellwise.operators.cleansers_sql import SILVER_CTES

USAGE_STREAM_DAILY_TOTALS_SQL = SILVER_CTES + """
SELECT CustomerID, SubscriptionID, UsageDate,
       CAST(sum(DataUsedGB) AS DECIMAL(20,2)) AS DataUsedGB,
       CAST(sum(VoiceMinutesUsed) AS DECIMAL(20,2)) AS VoiceMinutesUsed,
       CAST(sum(TextsSent) AS BIGINT) AS TextsSent,
       CAST(sum(RoamingCharges) AS DECIMAL(20,2)) AS RoamingCharges, count(*) AS RecordCount
FROM usage_s GROUP BY CustomerID, SubscriptionID, UsageDate
"""

ROAMING_STREAM_ALERTS_SQL = SILVER_CTES + """
SELECT CustomerID, UsageDate, CAST(sum(RoamingCharges) AS DECIMAL(20,2)) AS RoamingCharges,
       count(*) AS RecordCount
FROM usage_s GROUP BY CustomerID, UsageDate HAVING sum(RoamingCharges) > 50.00
"""

TICKET_STREAM_BACKLOG_SQL = """
SELECT Priority, count(*) FILTER (WHERE NOT coalesce(Status = 'Closed', FALSE)) AS OpenTickets,
       count(*) FILTER (WHERE coalesce(Status = 'Closed', FALSE)) AS ClosedTickets
FROM (SELECT *, row_number() OVER (PARTITION BY TicketID ORDER BY LastModified DESC) AS rn
      FROM service_tickets WHERE TicketID IS NOT NULL AND CustomerID IS NOT NULL) v
WHERE rn = 1 GROUP BY Priority
"""

OPEN_TICKET_ALARMS_SQL = """
WITH versions AS (SELECT DISTINCT TicketID, Priority, Status, timezone('UTC', LastModified) AS made,
                         timezone('UTC', OpenedDate) + to_hours(CASE Priority WHEN 'Critical' THEN 24 WHEN 'High' THEN 48
                                                                WHEN 'Medium' THEN 72 WHEN 'Low' THEN 168 END) AS due
                  FROM service_tickets WHERE TicketID IS NOT NULL)
SELECT TicketID, Priority, due, greatest(made, due) AS alarm FROM versions v
WHERE due IS NOT NULL AND Status IS DISTINCT FROM 'Closed' AND greatest(made, due) < TIMESTAMP '2024-07-01'
  AND NOT EXISTS (SELECT 1 FROM versions n WHERE n.TicketID = v.TicketID AND n.made > v.made AND n.made <= greatest(v.made, v.due))
QUALIFY row_number() OVER (PARTITION BY TicketID ORDER BY alarm) = 1
"""

BILL_PAYMENT_MATCHING_SQL = """
WITH bills AS (SELECT * FROM billing WHERE BillingID IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY BillingID ORDER BY LastModified) = 1),
     paid AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY PaymentID) = 1)
SELECT b.BillingID, b.BillingDate, b.TotalAmount, p.PaymentID, p.PaymentDate, p.Amount
FROM bills b LEFT JOIN paid p ON p.BillingID = b.BillingID AND p.PaymentDate BETWEEN b.BillingDate AND b.BillingDate + 30
WHERE p.PaymentID IS NOT NULL OR b.BillingDate + 30 < DATE '2024-07-01'
"""
