"""Reference SQL (DuckDB) for revenue assurance, coverage and lateness, written row by row."""

CURRENT = """
WITH bills AS (SELECT * FROM billing WHERE BillingID IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY BillingID ORDER BY LastModified DESC) = 1),
     lines AS (SELECT * FROM subscriptions WHERE SubscriptionID IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY SubscriptionID ORDER BY LastModified DESC) = 1),
     people AS (SELECT * FROM customers WHERE CustomerID IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY LastModified DESC) = 1),
     paid AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY PaymentID) = 1)
"""

PAYMENT_RECONCILIATION_SQL = CURRENT + """
SELECT id, booked, n, received, received - booked, last,
       CASE WHEN BillingID IS NULL THEN 'no bill' WHEN received = booked THEN 'matched'
            WHEN n = 0 THEN 'no payment' WHEN received < booked THEN 'short' ELSE 'over' END
FROM (SELECT k.id, b.BillingID, coalesce(b.PaidAmount, 0) AS booked,
             (SELECT count(*) FROM paid p WHERE p.BillingID = k.id) AS n,
             coalesce((SELECT sum(Amount) FROM paid p WHERE p.BillingID = k.id), 0) AS received,
             (SELECT max(PaymentDate) FROM paid p WHERE p.BillingID = k.id) AS last
      FROM (SELECT BillingID AS id FROM bills UNION SELECT BillingID FROM paid WHERE BillingID IS NOT NULL) k
      LEFT JOIN bills b ON b.BillingID = k.id) c
"""

COLLECTION_SPEED_SQL = CURRENT + """
, received AS (SELECT b.BillingID, b.BillingDate, b.TotalAmount, p.PaymentDate, p.Amount
               FROM bills b JOIN paid p USING (BillingID)
               WHERE b.TotalAmount > 0 AND p.Amount IS NOT NULL AND p.PaymentDate <= DATE '2024-07-01')
, settled AS (SELECT BillingID, min(PaymentDate - BillingDate) AS days FROM received r
              WHERE (SELECT sum(Amount) FROM received s
                     WHERE s.BillingID = r.BillingID AND s.PaymentDate <= r.PaymentDate) >= TotalAmount
              GROUP BY BillingID)
, months AS (SELECT date_trunc('month', BillingDate)::DATE AS m, count(*) AS n, sum(TotalAmount) AS billed,
                    count(days) AS settled, median(days) AS mid
             FROM bills LEFT JOIN settled USING (BillingID) WHERE TotalAmount > 0 GROUP BY 1)
SELECT m, n, billed, settled, mid,
       CASE WHEN last_day(m) + 30 <= DATE '2024-07-01' THEN coalesce((SELECT sum(Amount) FROM received
            WHERE date_trunc('month', BillingDate) = m AND PaymentDate <= BillingDate + 30), 0) END,
       CASE WHEN last_day(m) + 60 <= DATE '2024-07-01' THEN coalesce((SELECT sum(Amount) FROM received
            WHERE date_trunc('month', BillingDate) = m AND PaymentDate <= BillingDate + 60), 0) END,
       CASE WHEN last_day(m) + 90 <= DATE '2024-07-01' THEN coalesce((SELECT sum(Amount) FROM received
            WHERE date_trunc('month', BillingDate) = m AND PaymentDate <= BillingDate + 90), 0) END
FROM months
"""

UNBILLED_USAGE_SQL = CURRENT + """
SELECT u.SubscriptionID, u.m, u.days, l.CustomerID, l.PlanID,
       (SELECT max(MonthlyPrice) FROM plans p WHERE p.PlanID = l.PlanID)
FROM (SELECT SubscriptionID, date_trunc('month', UsageDate)::DATE AS m, count(DISTINCT UsageDate) AS days
      FROM usage_data WHERE SubscriptionID IS NOT NULL
        AND (DataUsedMB > 0 OR VoiceMinutesUsed > 0 OR TextsSent > 0 OR RoamingCharges > 0) GROUP BY 1, 2) u
LEFT JOIN lines l USING (SubscriptionID)
WHERE u.m IN (SELECT date_trunc('month', BillingDate) FROM bills)
  AND NOT EXISTS (SELECT 1 FROM bills b WHERE b.SubscriptionID = u.SubscriptionID
                  AND date_trunc('month', b.BillingDate) = u.m)
"""

RECURRING_REVENUE_MOVEMENT_SQL = CURRENT + """
, priced AS (SELECT *, coalesce((SELECT max(MonthlyPrice) FROM plans p WHERE p.PlanID = l.PlanID), 0) AS price
             FROM lines l WHERE StartDate IS NOT NULL AND (EndDate IS NULL OR EndDate > StartDate))
, months AS (SELECT m::DATE AS m, last_day(m::DATE) AS this, m::DATE - 1 AS previous
             FROM range(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m))
, judged AS (SELECT m, price, StartDate <= previous AND (EndDate IS NULL OR EndDate > previous) AS was,
                    StartDate <= this AND (EndDate IS NULL OR EndDate > this) AS runs FROM months, priced)
SELECT m, coalesce(sum(price) FILTER (was), 0), coalesce(sum(price) FILTER (runs AND NOT was), 0),
       coalesce(sum(price) FILTER (was AND NOT runs), 0), coalesce(sum(price) FILTER (runs), 0),
       count(*) FILTER (runs)
FROM judged GROUP BY m
"""

BEST_PLAN_PER_LINE_SQL = CURRENT + """
, monthly AS (SELECT SubscriptionID, month(UsageDate) AS m, sum(DataUsedMB) AS mb, sum(VoiceMinutesUsed) AS minutes,
                     sum(TextsSent) AS texts
              FROM (SELECT DISTINCT * FROM usage_data) d
              WHERE UsageDate >= DATE '2024-04-01' AND UsageDate < DATE '2024-07-01' GROUP BY 1, 2)
, active AS (SELECT l.SubscriptionID, l.PlanID, coalesce(max(mb), 0) AS mb, coalesce(max(minutes), 0) AS minutes,
                    coalesce(max(texts), 0) AS texts
             FROM lines l LEFT JOIN monthly USING (SubscriptionID) WHERE l.Status = 'Active' GROUP BY 1, 2)
, fits AS (SELECT a.SubscriptionID, p.PlanID, p.MonthlyPrice FROM active a JOIN plans p
           ON p.PlanID IS NOT NULL AND p.PlanName IS NOT NULL AND p.MonthlyPrice >= 0
           AND (coalesce(p.IsUnlimited, false) OR (coalesce(p.DataAllowanceGB * 1024 >= mb, true)
                AND coalesce(p.VoiceMinutes >= minutes, true) AND coalesce(p.TextMessages >= texts, true)))
           QUALIFY row_number() OVER (PARTITION BY a.SubscriptionID ORDER BY p.MonthlyPrice, p.PlanID) = 1)
SELECT a.SubscriptionID, a.PlanID, mb, minutes, texts, f.PlanID, f.MonthlyPrice
FROM active a LEFT JOIN fits f USING (SubscriptionID)
"""

USAGE_LATENESS_SQL = """
WITH r AS (SELECT UsageID, min(UsageDate) AS used,
                  (SELECT min(timezone('UTC', ArrivedAt)) FROM usage_arrivals a WHERE a.UsageID = u.UsageID) AS came
           FROM usage_data u WHERE UsageID IS NOT NULL GROUP BY 1),
     c AS (SELECT date_trunc('month', used)::DATE AS m, greatest(came::DATE - used, 0) AS late, count(*) AS n
           FROM r WHERE came IS NOT NULL GROUP BY 1, 2)
SELECT m, late, n, (SELECT sum(n) FROM c d WHERE d.m = c.m AND d.late <= c.late)
                   / (SELECT sum(n) FROM c d WHERE d.m = c.m)::DOUBLE FROM c
"""

CUSTOMER_LIFETIME_BILLING_SQL = CURRENT + """
, clean AS (SELECT CustomerID, count(*) AS n, sum(round(TotalAmount, 2)) AS billed, sum(round(PaidAmount, 2)) AS paid
            FROM bills WHERE CustomerID IS NOT NULL AND SubscriptionID IS NOT NULL GROUP BY 1)
SELECT coalesce(p.CustomerID, c.CustomerID), coalesce(n, 0), coalesce(billed, 0), coalesce(paid, 0),
       round((DATE '2024-07-01' - CustomerSince)::DECIMAL(12, 4) / 30, 2)::DECIMAL(14, 2)
FROM people p FULL JOIN clean c ON p.CustomerID = c.CustomerID
"""
