"""Reference SQL (DuckDB) for the per-customer rollups and the top data users.

Runs over the raw source tables as views; see ``cleansers_sql`` for the
shared silver expressions and fixed parameters.
"""

from cellwise.operators.cleansers_sql import AS_OF, SILVER_CTES
from cellwise.operators.sql_helpers import mean_of_cents

USAGE_30D_SELECT = f"""
SELECT CustomerID,
       CAST(sum(DataUsedGB) AS DECIMAL(20,2)) AS DataUsedGB_Last30Days,
       CAST(sum(VoiceMinutesUsed) AS DECIMAL(20,2)) AS VoiceMinutes_Last30Days,
       CAST(sum(TextsSent) AS BIGINT) AS Texts_Last30Days,
       CAST(sum(RoamingCharges) AS DECIMAL(20,2)) AS RoamingCharges_Last30Days
FROM usage_s WHERE UsageDate >= {AS_OF} - INTERVAL 30 DAY
GROUP BY CustomerID
"""

TICKET_ROLLUP_SELECT = f"""
SELECT CustomerID, count(*) AS TotalTickets,
       count(*) FILTER (WHERE IsClosed = FALSE) AS OpenTickets,
       count(*) FILTER (WHERE Priority IN ('High', 'Critical')) AS HighPriorityTickets,
       {mean_of_cents("ResolutionTimeHours", 6, "DECIMAL(14,6)")} AS AvgResolutionTimeHours
FROM tickets_s GROUP BY CustomerID
"""

RECENCY_SELECT = f"""
SELECT CustomerID, max(UsageDate) AS LastUsageDate,
       CAST({AS_OF} - max(UsageDate) AS INTEGER) AS DaysSinceLastUsage
FROM usage_s GROUP BY CustomerID
"""

CUSTOMER_USAGE_30D_SQL = SILVER_CTES + USAGE_30D_SELECT
CUSTOMER_TICKET_ROLLUP_SQL = SILVER_CTES + TICKET_ROLLUP_SELECT
CUSTOMER_USAGE_RECENCY_SQL = SILVER_CTES + RECENCY_SELECT

TOP_DATA_USERS_SQL = SILVER_CTES + f"""
SELECT CustomerID, CAST(rn AS INTEGER) AS Rank, DataUsedGB_Last30Days FROM (
  SELECT CustomerID, DataUsedGB_Last30Days,
         row_number() OVER (ORDER BY DataUsedGB_Last30Days DESC, CustomerID ASC) AS rn
  FROM ({USAGE_30D_SELECT}) u WHERE DataUsedGB_Last30Days IS NOT NULL) r
WHERE rn <= 100
"""
