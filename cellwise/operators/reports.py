"""Reports over the marts and the silver tables.

The first five are the documented queries over the gold marts; the rest
answer day-to-day questions of billing, support, device and network teams
from the cleansed tables.  Where a report is about current state it first
reduces versioned rows to their latest version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.operators.marts import met_sla, price_segment, sla_limit_hours


# ------------------------------------------------------------- over the marts

def customer_preview(profile: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the customer profile, as a smoke check of the mart."""
    return profile.limit(n)


def high_risk_customers(profile: DataFrame) -> DataFrame:
    """Profile rows flagged High churn risk, largest current bill first (NULLs last)."""
    return (profile.filter(F.col("ChurnRisk") == "High")
            .select("CustomerID", "FirstName", "LastName", "CustomerSegment", "ChurnRisk",
                    "CurrentBillAmount", "DataUsedGB_Last30Days")
            .orderBy(F.col("CurrentBillAmount").desc_nulls_last()))


def revenue_by_plan(revenue: DataFrame) -> DataFrame:
    """Plans ranked by total revenue (NULLs last), one row per mart row."""
    return (revenue.select("PlanName", "TotalCustomers", "TotalRevenue", "CollectionRate",
                           "MonthlyRecurringRevenue")
            .orderBy(F.col("TotalRevenue").desc_nulls_last()))


def usage_profile_matrix(usage: DataFrame) -> DataFrame:
    """Rows, mean data use and upgrade candidates per data and voice profile pair."""
    return (usage.groupBy("DataUsageProfile", "VoiceUsageProfile")
            .agg(F.count(F.lit(1)).alias("CustomerCount"),
                 F.avg("TotalDataUsedGB").alias("AvgDataGB"),
                 F.count_if(F.col("ShouldUpgradePlan") == F.lit(True)).alias("UpgradeOpportunities")))


def top_data_users(usage_30d: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most data over the trailing window.

    Ranked by data descending, ties by CustomerID.  A global sort with a
    limit is planned by Spark as a top-k per partition plus one merge, so
    only ``n`` rows per partition move.
    """
    ranked = (usage_30d.filter(F.col("DataUsedGB_Last30Days").isNotNull())
              .select("CustomerID", "DataUsedGB_Last30Days")
              .orderBy(F.col("DataUsedGB_Last30Days").desc(), F.col("CustomerID").asc())
              .limit(n))
    w = Window.orderBy(F.col("DataUsedGB_Last30Days").desc(), F.col("CustomerID").asc())
    return ranked.select("CustomerID", F.row_number().over(w).cast("int").alias("Rank"),
                         "DataUsedGB_Last30Days")


# ------------------------------------------------------------------- billing

def revenue_by_month(bills: DataFrame) -> DataFrame:
    """Billed, collected and outstanding amounts per billing month.

    ``bills`` is the cleansed current state of the bills (one row per bill).
    """
    return (bills.groupBy(F.trunc("BillingDate", "month").alias("BillingMonth"))
            .agg(F.count(F.lit(1)).alias("Bills"),
                 F.sum("TotalAmount").alias("Billed"),
                 F.sum("PaidAmount").alias("Collected"),
                 F.sum("OutstandingAmount").alias("Outstanding"),
                 F.count_if(F.col("IsOverdue") == F.lit(True)).alias("OverdueBills"))
            .withColumn("CollectionRate", F.expr("ROUND(Collected * 100.0 / NULLIF(Billed, 0), 2)")))


# Days-past-due buckets: upper bound (inclusive) and label, in order.
AGING_BUCKETS = ((30, "1-30"), (60, "31-60"), (90, "61-90"))


def overdue_aging(bills: DataFrame, as_of: dt.date) -> DataFrame:
    """Overdue bills per days-past-due bucket with outstanding amounts and customers."""
    days = F.datediff(F.lit(as_of), F.col("DueDate"))
    bucket = F.when(F.col("DueDate").isNull() | (days <= 0), F.lit("not yet due"))
    for upper, label in AGING_BUCKETS:
        bucket = bucket.when(days <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit("90+"))
    return (bills.filter(F.col("IsOverdue") == F.lit(True))
            .groupBy(bucket.alias("AgingBucket"))
            .agg(F.count(F.lit(1)).alias("Bills"),
                 F.sum("OutstandingAmount").alias("Outstanding"),
                 F.count_distinct("CustomerID").alias("Customers")))


# ----------------------------------------------------------------- customers

def plan_subscriber_counts(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Lines, active lines and distinct active customers per catalogue plan.

    ``lines`` is the current state of subscriptions; lines without a
    customer or plan, or naming a plan missing from ``plans``, do not count.
    """
    valid = lines.filter(F.col("CustomerID").isNotNull() & F.col("PlanID").isNotNull())
    active = F.col("Status") == "Active"
    per_customer = valid.groupBy("PlanID", "CustomerID").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(active).alias("active_lines"))
    per_plan = per_customer.groupBy("PlanID").agg(
        F.sum("lines").alias("Lines"), F.sum("active_lines").alias("ActiveLines"),
        F.count_if(F.col("active_lines") > 0).alias("ActiveCustomers"))
    return (plans.select("PlanID", "PlanName").join(per_plan, "PlanID", "left")
            .select("PlanID", "PlanName",
                    F.coalesce("Lines", F.lit(0)).cast("bigint").alias("Lines"),
                    F.coalesce("ActiveLines", F.lit(0)).cast("bigint").alias("ActiveLines"),
                    F.coalesce("ActiveCustomers", F.lit(0)).cast("bigint").alias("ActiveCustomers")))


def city_coverage_counts(towers: DataFrame, customers: DataFrame) -> DataFrame:
    """Towers and customers per city, each counted once.

    Cities come from either side; NULL city or state rows are left out.
    """
    located = F.col("State").isNotNull() & F.col("City").isNotNull()
    per_tower = (towers.filter(located & F.col("TowerID").isNotNull())
                 .groupBy("State", "City", "TowerID")
                 .agg(F.max(F.col("IsOperational").cast("int")).alias("op"),
                      F.max(F.coalesce(F.col("Coverage5G"), F.lit(False)).cast("int")).alias("g5")))
    tower_side = per_tower.groupBy("State", "City").agg(
        F.count(F.lit(1)).alias("Towers"), F.sum("op").alias("OperationalTowers"),
        F.sum("g5").alias("Towers5G"))
    per_customer = (customers.filter(located & F.col("CustomerID").isNotNull())
                    .groupBy("State", "City", "CustomerID")
                    .agg(F.max((F.col("AccountStatus") == "Active").cast("int")).alias("active")))
    customer_side = per_customer.groupBy("State", "City").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum(F.coalesce("active", F.lit(0))).alias("ActiveCustomers"))
    joined = tower_side.join(customer_side, ["State", "City"], "full")
    return joined.select(
        "State", "City",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("Towers", "OperationalTowers", "Towers5G", "Customers", "ActiveCustomers")])


# ------------------------------------------------------------------- support

def sla_breaches(tickets: DataFrame) -> DataFrame:
    """Every closed ticket row judged against its priority's resolution-time limit."""
    return (tickets.filter(F.col("IsClosed") == F.lit(True))
            .select("TicketID", "CustomerID", "Priority", "ResolutionTimeHours",
                    sla_limit_hours().cast("int").alias("LimitHours"),
                    met_sla().alias("MetSLA")))


def agent_workload(tickets: DataFrame) -> DataFrame:
    """Tickets, closed tickets and resolution hours per agent.

    ``tickets`` is the cleansed current state (one row per ticket).  The
    median is exact and interpolated between the two middle values.
    """
    closed = F.col("IsClosed") == F.lit(True)
    hours = F.when(closed, F.col("ResolutionTimeHours").cast("double"))
    return (tickets.filter(F.col("AgentID").isNotNull())
            .groupBy("AgentID")
            .agg(F.count(F.lit(1)).alias("Tickets"),
                 F.count_if(closed).alias("ClosedTickets"),
                 F.avg(hours).alias("AvgResolutionHours"),
                 F.percentile(hours, F.lit(0.5)).alias("MedianResolutionHours")))


# ------------------------------------------------------------------- devices

def device_upgrade_candidates(devices: DataFrame, as_of: dt.date, min_age_days: int = 730,
                              lapsed_days: int = 180) -> DataFrame:
    """Assigned devices older than ``min_age_days``, flagging long-lapsed warranties."""
    age = F.datediff(F.lit(as_of), F.col("PurchaseDate"))
    lapsed = F.datediff(F.lit(as_of), F.col("WarrantyExpiration")) > lapsed_days
    return (devices.filter((F.col("IsAssignedToCustomer") == F.lit(True)) & (age > min_age_days))
            .select("DeviceID", "CustomerID", "Manufacturer", "Model",
                    age.alias("DeviceAgeDays"),
                    F.coalesce(lapsed, F.lit(False)).alias("HighPriority")))


def payment_method_mix_by_month(bills: DataFrame) -> DataFrame:
    """Bills, billed and collected amounts per billing month and payment method.

    ``bills`` is the cleansed current state of the bills.  ``ShareOfBills``
    is the method's percentage of the month's bills; the month total is a
    window over the already aggregated rows (a handful per month).
    """
    per_method = (bills.groupBy(F.trunc("BillingDate", "month").alias("BillingMonth"), "PaymentMethod")
                  .agg(F.count(F.lit(1)).alias("Bills"),
                       F.sum("TotalAmount").alias("Billed"),
                       F.sum("PaidAmount").alias("Collected")))
    month = Window.partitionBy("BillingMonth")
    return per_method.withColumn("MonthBills", F.sum("Bills").over(month)).select(
        "BillingMonth", "PaymentMethod", "Bills", "Billed", "Collected",
        F.expr("ROUND(Bills * 100.0 / NULLIF(MonthBills, 0), 2)").alias("ShareOfBills"))


def plan_overage_summary(usage: DataFrame, lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers over their plan's monthly data and voice allowances, per plan and usage month.

    Usage is summed per line and month first, mapped to plans through the
    current lines, and compared per customer, plan and month with the
    plan's allowances (limited plans with a known allowance only).
    ``ExcessDataGB`` and ``ExcessVoiceMinutes`` sum the use above them.
    """
    per_line = (usage.groupBy("SubscriptionID", "CustomerID",
                              F.trunc("UsageDate", "month").alias("UsageMonth"))
                .agg(F.sum("DataUsedGB").alias("gb"), F.sum("VoiceMinutesUsed").alias("minutes")))
    mapped = per_line.join(lines.filter(F.col("PlanID").isNotNull()).select("SubscriptionID", "PlanID"),
                           "SubscriptionID")
    per_customer = mapped.groupBy("PlanID", "CustomerID", "UsageMonth").agg(
        F.sum("gb").alias("gb"), F.sum("minutes").alias("minutes"))
    limited = F.coalesce(F.col("IsUnlimited") == F.lit(False), F.lit(False))
    over_data = limited & F.col("DataAllowanceGB").isNotNull() & (F.col("gb") > F.col("DataAllowanceGB"))
    over_voice = limited & F.col("VoiceMinutes").isNotNull() & (F.col("minutes") > F.col("VoiceMinutes"))
    return (per_customer.join(plans.select("PlanID", "PlanName", "DataAllowanceGB", "VoiceMinutes",
                                           "IsUnlimited"), "PlanID")
            .groupBy("PlanID", "PlanName", "UsageMonth")
            .agg(F.count(F.lit(1)).alias("Customers"),
                 F.count_if(over_data).alias("OverAllowanceCustomers"),
                 F.sum(F.when(over_data, F.col("gb") - F.col("DataAllowanceGB"))).alias("excess"),
                 F.count_if(over_voice).alias("OverVoiceAllowanceCustomers"),
                 F.sum(F.when(over_voice, F.col("minutes") - F.col("VoiceMinutes"))).alias("excess_voice"))
            .select("PlanID", "PlanName", "UsageMonth", "Customers", "OverAllowanceCustomers",
                    F.col("excess").cast("decimal(20,2)").alias("ExcessDataGB"),
                    "OverVoiceAllowanceCustomers",
                    F.col("excess_voice").cast("decimal(20,2)").alias("ExcessVoiceMinutes")))


def ticket_reopen_rate(tickets: DataFrame) -> DataFrame:
    """Tickets reopened after being closed, per issue type of their latest version.

    ``tickets`` holds every version of every ticket (rows equal in TicketID
    and LastModified are copies).  A reopen is a version whose Status is not
    exactly 'Closed' directly after a version that is.  Per issue type:
    Tickets, ReopenedTickets (at least one reopen), Reopens (all reopen
    events) and ReopenRate = round(ReopenedTickets * 100.0 / Tickets, 2).
    """
    from cellwise.operators.versions import distinct_versions

    versions = distinct_versions(tickets.select("TicketID", "LastModified", "Status", "IssueType"),
                                 "TicketID")
    w = Window.partitionBy("TicketID").orderBy("LastModified")
    closed = F.coalesce(F.col("Status") == "Closed", F.lit(False))
    was_closed = F.coalesce(F.lag(closed).over(w), F.lit(False))
    per_ticket = (versions.withColumn("reopen", (was_closed & ~closed).cast("int"))
                  .groupBy("TicketID")
                  .agg(F.sum("reopen").alias("reopens"),
                       F.max(F.struct("LastModified", "IssueType")).alias("latest")))
    return (per_ticket.groupBy(F.col("latest.IssueType").alias("IssueType"))
            .agg(F.count(F.lit(1)).alias("Tickets"),
                 F.count_if(F.col("reopens") > 0).alias("ReopenedTickets"),
                 F.sum("reopens").cast("bigint").alias("Reopens"))
            .withColumn("ReopenRate", F.expr("ROUND(ReopenedTickets * 100.0 / NULLIF(Tickets, 0), 2)")))


def line_status_transitions(subscriptions: DataFrame) -> DataFrame:
    """Lines changing status, per month of the change and (from, to) status pair.

    ``subscriptions`` holds every version of every line (rows equal in
    SubscriptionID and LastModified are copies).  A transition is a version
    whose Status differs from the previous version's (NULL compared as a
    value); its month is the month of the new version's LastModified.
    """
    from cellwise.operators.versions import distinct_versions

    versions = distinct_versions(subscriptions.select("SubscriptionID", "LastModified", "Status"),
                                 "SubscriptionID")
    w = Window.partitionBy("SubscriptionID").orderBy("LastModified")
    changes = (versions.withColumn("FromStatus", F.lag("Status").over(w))
               .withColumn("n", F.row_number().over(w))
               .filter((F.col("n") > 1) & ~F.col("FromStatus").eqNullSafe(F.col("Status"))))
    return (changes.groupBy(F.trunc(F.to_date("LastModified"), "month").alias("ChangeMonth"),
                            "FromStatus", F.col("Status").alias("ToStatus"))
            .agg(F.count(F.lit(1)).alias("Lines")))


# ------------------------------------------------------------- late arrivals

def usage_lateness(usage: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Records per month of use and days until their first arrival.

    A record that was re-sent or corrected counts once, by its earliest date
    and its first arrival.  ``ShareArrived`` is the share of the month's
    records that had arrived by then.
    """
    dated = usage.filter("UsageID IS NOT NULL").groupBy("UsageID").agg(F.min("UsageDate").alias("used"))
    came = arrivals.filter("UsageID IS NOT NULL").groupBy("UsageID").agg(F.min("ArrivedAt").alias("arrived"))
    late = F.greatest(F.datediff(F.to_date("arrived"), "used"), F.lit(0))
    counted = (dated.join(came, "UsageID").groupBy(F.trunc("used", "month").alias("UsageMonth"), late.alias("DaysLate"))
               .agg(F.count(F.lit(1)).alias("Records")))
    month = Window.partitionBy("UsageMonth")
    return counted.select("UsageMonth", "DaysLate", "Records",
                          (F.sum("Records").over(month.orderBy("DaysLate")) / F.sum("Records").over(month))
                          .alias("ShareArrived"))


# --------------------------------------------------------------- churn model

def churn_propensity_by_segment(scores: DataFrame, customers: DataFrame, lines: DataFrame, plans: DataFrame,
                                by_rules: DataFrame) -> DataFrame:
    """The churn model's mean probability beside actual inactivity and the rules' verdict.

    Customers are grouped by city and by the price segment of their dearest
    active line.  ``by_rules`` has each customer's worst rule-based category;
    customers it lacks don't count in ``RuleHighShare``.
    """
    prices = plans.filter("PlanID IS NOT NULL").groupBy("PlanID").agg(F.max("MonthlyPrice").alias("MonthlyPrice"))
    dearest = (lines.filter("Status = 'Active'").join(prices, "PlanID").groupBy("CustomerID")
               .agg(F.max("MonthlyPrice").alias("MonthlyPrice")))
    risk = by_rules.select("CustomerID", F.col("WorstChurnRiskCategory").isin("Critical", "High").alias("risky"))
    return (scores.join(customers.select("CustomerID", "City", "AccountStatus"), "CustomerID")
            .join(dearest, "CustomerID", "left").join(risk, "CustomerID", "left")
            .groupBy(price_segment().alias("CustomerSegment"), "City")
            .agg(F.count(F.lit(1)).alias("Customers"), F.mean("ChurnProbability").alias("MeanChurnProbability"),
                 F.mean((F.col("AccountStatus") == "Inactive").cast("int")).alias("InactiveShare"),
                 F.mean(F.col("risky").cast("int")).alias("RuleHighShare")))
