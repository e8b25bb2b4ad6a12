"""Reference SQL (DuckDB) for histories of lines, bills and customers, written row by row."""

from cellwise.operators.assurance_sql import CURRENT

BILL_AUDIT_SQL = CURRENT + """
, dated AS (SELECT b.*, (SELECT max(LastModified) FROM subscriptions v WHERE v.SubscriptionID = b.SubscriptionID
                         AND timezone('UTC', v.LastModified) < b.BillingDate + INTERVAL 1 DAY) AS made
            FROM bills b)
, joined AS (SELECT d.BillingID, d.BillingDate, d.SubscriptionID, d.made, d.TotalAmount, v.PlanID, v.Status, v.EndDate,
                    (SELECT max(MonthlyPrice) FROM plans p WHERE p.PlanID = v.PlanID) AS price
             FROM dated d LEFT JOIN (SELECT DISTINCT * FROM subscriptions) v
             ON v.SubscriptionID = d.SubscriptionID AND v.LastModified = d.made)
SELECT BillingID, PlanID, Status, price, TotalAmount - price,
       CASE WHEN SubscriptionID IS NULL OR SubscriptionID NOT IN (SELECT SubscriptionID FROM lines) THEN 'no line'
            WHEN made IS NULL THEN 'no version yet' WHEN EndDate < BillingDate THEN 'ended line'
            WHEN price IS NULL THEN 'no price' WHEN TotalAmount < price THEN 'below price' ELSE 'ok' END
FROM joined
"""

IDLE_PERIODS_SQL = CURRENT + """
, used AS (SELECT DISTINCT SubscriptionID AS id, UsageDate AS d FROM usage_data
           WHERE UsageID IS NOT NULL AND CustomerID IS NOT NULL AND SubscriptionID IS NOT NULL
             AND UsageDate <= DATE '2024-07-01')
, periods AS (SELECT id, d, (SELECT min(n.d) FROM used n WHERE n.id = u.id AND n.d > u.d) AS next,
                     (SELECT EndDate FROM lines l WHERE l.SubscriptionID = u.id) AS ended FROM used u)
SELECT id, d, next, coalesce(next, least(DATE '2024-07-01', ended)) - d AS idle,
       next IS NULL AND (ended IS NULL OR ended >= DATE '2024-07-01')
FROM periods WHERE idle > 7
"""

LINE_SURVIVAL_BY_PLAN_SQL = CURRENT + """
, lived AS (SELECT PlanID, least(EndDate, DATE '2024-07-01') - StartDate AS days,
                   coalesce(EndDate <= DATE '2024-07-01', false) AS ended
            FROM lines WHERE StartDate < DATE '2024-07-01' AND (EndDate IS NULL OR EndDate > StartDate))
, steps AS (SELECT PlanID, days, count(*) AS n, (SELECT count(*) FROM lived r
                   WHERE r.PlanID IS NOT DISTINCT FROM l.PlanID AND r.days >= l.days) AS at_risk
            FROM lived l WHERE ended GROUP BY PlanID, days)
SELECT PlanID, days, at_risk, n, (SELECT product(1 - e.n / e.at_risk) FROM steps e
                                  WHERE e.PlanID IS NOT DISTINCT FROM s.PlanID AND e.days <= s.days)
FROM steps s
"""

CUSTOMER_TIMELINE_SQL = CURRENT + """
, tickets AS (SELECT * FROM service_tickets WHERE TicketID IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY TicketID ORDER BY LastModified DESC) = 1)
, told AS (SELECT DISTINCT * FROM (
    SELECT CustomerID AS id, CustomerSince AS d, 'joined' AS kind, CustomerID AS ref FROM people
    UNION ALL SELECT CustomerID, StartDate, 'line started', SubscriptionID FROM lines
    UNION ALL SELECT CustomerID, EndDate, 'line ended', SubscriptionID FROM lines
    UNION ALL SELECT CustomerID, BillingDate, 'billed', BillingID FROM bills
    UNION ALL SELECT b.CustomerID, p.PaymentDate, 'paid', p.PaymentID FROM paid p JOIN bills b USING (BillingID)
    UNION ALL SELECT CustomerID, timezone('UTC', OpenedDate)::DATE, 'ticket opened', TicketID FROM tickets
    UNION ALL SELECT CustomerID, timezone('UTC', ClosedDate)::DATE, 'ticket closed', TicketID FROM tickets
    UNION ALL SELECT CustomerID, PurchaseDate, 'device bought', DeviceID FROM device_inventory)
  WHERE id IS NOT NULL AND ref IS NOT NULL AND d <= DATE '2024-07-01')
SELECT id, d, kind, ref, d - (SELECT max(e.d) FROM told e WHERE e.id = t.id AND e.d < t.d) FROM told t
"""


def _subtotals() -> str:
    """One plain grouping per subset of the four columns."""
    columns = {"month": "m", "plan": "PlanID", "state": "State", "city": "City"}
    parts = []
    for bits in range(16):
        kept = [name for i, name in enumerate(columns) if bits >> i & 1]
        shown = ", ".join(c if name in kept else "NULL" for name, c in columns.items())
        grouped = f"GROUP BY {', '.join(columns[name] for name in kept)}" if kept else "HAVING count(*) > 0"
        parts.append(f"SELECT '{'+'.join(kept) or 'total'}', {shown}, count(*), coalesce(sum(billed), 0), "
                     f"coalesce(sum(collected), 0), count(DISTINCT CustomerID) FROM placed {grouped}")
    return "\nUNION ALL ".join(parts)


REVENUE_CUBE_SQL = CURRENT + """
, placed AS (SELECT date_trunc('month', BillingDate)::DATE AS m, l.PlanID, p.State, p.City, b.CustomerID,
                    round(TotalAmount, 2) AS billed, round(PaidAmount, 2) AS collected
             FROM bills b LEFT JOIN lines l USING (SubscriptionID) LEFT JOIN people p ON p.CustomerID = b.CustomerID
             WHERE b.CustomerID IS NOT NULL AND b.SubscriptionID IS NOT NULL)
""" + _subtotals()
