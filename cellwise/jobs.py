"""Runnable jobs: one function per report or table, over a folder of sources.

Every job takes a Spark session and ``source_dir``, a folder holding the
eight operator tables as ``<name>.parquet``, and returns a DataFrame.  Jobs
whose definition is to store a table (silver tables, marts, current-state
tables, the refreshes) write it into a namespace of their own for that
folder (see ``target_for``) and return the stored table.

Run parameters default to the data's reference date (``REFERENCE_DATE``)
with ``run_ts`` at its midnight, so repeated runs are identical; pass a
``RunParams`` for an operational run.

The source timestamps are UTC, and ticket hours, date cut-offs and the
refresh time are read in the session time zone, so every job sets the
session time zone to UTC before it builds its plan.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.functions.lineage import stamp_lineage
from cellwise.operators import assurance, churn_totals, line_histories, marts, profiling, reports, rollups, versions
from cellwise.operators.cleansers import CLEANSERS, cleanser
from cellwise.operators.linked_accounts import linked_accounts as link_accounts
from cellwise.operators.nearest_tower import coverage_by_distance as nearest_towers
from cellwise.operators.quality import expectation_counts, rejected_rows as rejected
from cellwise.plans import maintenance, refresh
from cellwise.plans.merge import merge_history, upsert_latest
from cellwise.plans.tables import Target, materialize_table
from cellwise.session import shared_scratch
from cellwise.settings import RunParams
from cellwise.sources.descriptors import PAYMENTS, SOURCES, descriptor
from cellwise.sources.files import read_source, read_sources

DEFAULT = RunParams()


# ------------------------------------------------------------------ plumbing

def _in_utc(job):
    """Run ``job(spark, source_dir)`` with the session time zone set to UTC."""
    @functools.wraps(job)
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return job(spark, source_dir)
    return run


def target_for(spark: SparkSession, source_dir: str, prefix: str = "cellwise") -> Target:
    """The namespace a job writes to for ``source_dir``.

    One namespace per source folder, inside the session's shared scratch
    folder, so reruns over the same sources replace the same tables and
    runs over different folders never mix.
    """
    folder = source_dir if ":/" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(folder.encode()).hexdigest()[:10]
    ns = f"{prefix}_{digest}"
    return Target(ns, f"{shared_scratch(spark)}/warehouse/{ns}")


def bronze(spark: SparkSession, source_dir: str, name: str,
           params: RunParams = DEFAULT) -> DataFrame:
    """A source with lineage columns, as landed in bronze (not stored)."""
    d = descriptor(name)
    return stamp_lineage(read_source(spark, source_dir, name), params.refresh_ts,
                         params.source_system, d.source_table)


def silver(spark: SparkSession, source_dir: str, name: str,
           params: RunParams = DEFAULT) -> DataFrame:
    """A silver table computed from its source (lazy, not stored)."""
    return cleanser(name).clean(bronze(spark, source_dir, name, params), params.as_of)


class _OnDemand(dict):
    """A name -> DataFrame mapping that builds each entry on first use."""

    def __init__(self, build):
        super().__init__()
        self._build = build

    def __missing__(self, name):
        self[name] = value = self._build(name)
        return value


def silver_all(spark: SparkSession, source_dir: str,
               params: RunParams = DEFAULT) -> dict[str, DataFrame]:
    """All silver tables, each read and built only when a job asks for it."""
    return _OnDemand(lambda name: silver(spark, source_dir, name, params))


def _current(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The latest version of each key, for reports: only the columns they use are read."""
    return versions.current_values(read_source(spark, source_dir, name), descriptor(name).primary_key)


def current_silver(spark: SparkSession, source_dir: str, name: str,
                   params: RunParams = DEFAULT) -> DataFrame:
    """The latest version of each key, cleaned by the table's cleanser, for reports."""
    return cleanser(name).clean(_current(spark, source_dir, name), params.as_of)


# ------------------------------------------------------------------- silver

def _write_silver(spark: SparkSession, source_dir: str, name: str,
                  params: RunParams = DEFAULT) -> DataFrame:
    stored, _ = refresh.write_silver(spark, bronze(spark, source_dir, name, params),
                                     cleanser(name), target_for(spark, source_dir), params)
    return stored


@_in_utc
def customers_silver(spark, source_dir):
    """Customers with an id and a plausible e-mail, typed; unknown statuses flagged."""
    return _write_silver(spark, source_dir, "customers")


@_in_utc
def plans_silver(spark, source_dir):
    """Plans with an id and a name, prices and allowances as decimals."""
    return _write_silver(spark, source_dir, "plans")


@_in_utc
def subscriptions_silver(spark, source_dir):
    """Lines with subscription, customer and plan ids; unknown statuses flagged."""
    return _write_silver(spark, source_dir, "subscriptions")


@_in_utc
def billing_silver(spark, source_dir):
    """Bills rounded to cents with outstanding amount and paid/overdue flags."""
    return _write_silver(spark, source_dir, "billing")


@_in_utc
def usage_data_silver(spark, source_dir):
    """Usage in gigabytes with rounded measures and a roaming flag."""
    return _write_silver(spark, source_dir, "usage_data")


@_in_utc
def service_tickets_silver(spark, source_dir):
    """Tickets with resolution hours and a closed flag."""
    return _write_silver(spark, source_dir, "service_tickets")


@_in_utc
def device_inventory_silver(spark, source_dir):
    """Devices with warranty-expired and assigned flags."""
    return _write_silver(spark, source_dir, "device_inventory")


@_in_utc
def network_towers_silver(spark, source_dir):
    """Cell sites with six-place coordinates and an operational flag."""
    return _write_silver(spark, source_dir, "network_towers")


# --------------------------------------------------------------------- gold

def _mart(spark: SparkSession, source_dir: str, name: str,
          params: RunParams = DEFAULT, write: bool = True) -> DataFrame:
    df, comment = refresh.build_mart(name, silver_all(spark, source_dir, params), params)
    if not write:
        return df
    return materialize_table(spark, df, target_for(spark, source_dir), name, comment,
                             {"quality": "gold"})


@_in_utc
def customer_360(spark, source_dir):
    """Wide customer profile over active lines, bills, active devices, usage and tickets."""
    return _mart(spark, source_dir, "customer_360")


@_in_utc
def churn_risk_analysis(spark, source_dir):
    """Rule-based churn score, category, actions and lifetime value."""
    return _mart(spark, source_dir, "churn_risk_analysis")


@_in_utc
def revenue_analytics(spark, source_dir):
    """Revenue, collection and recurring revenue per plan."""
    return _mart(spark, source_dir, "revenue_analytics")


@_in_utc
def usage_analytics(spark, source_dir):
    """Trailing usage against allowances per customer and plan."""
    return _mart(spark, source_dir, "usage_analytics")


@_in_utc
def network_coverage_analysis(spark, source_dir):
    """Tower mix, 5G share and expansion priority per city."""
    return _mart(spark, source_dir, "network_coverage_analysis")


@_in_utc
def device_lifecycle_management(spark, source_dir):
    """Stock, warranty and upgrade counts per device model."""
    return _mart(spark, source_dir, "device_lifecycle_management")


@_in_utc
def support_metrics(spark, source_dir):
    """Support volume, resolution time and SLA per issue type and priority."""
    return _mart(spark, source_dir, "support_metrics")


# ------------------------------------------------------------ mart reports

@_in_utc
def customer_preview(spark, source_dir):
    """Ten rows of the customer profile."""
    return reports.customer_preview(_mart(spark, source_dir, "customer_360", write=False))


@_in_utc
def high_risk_customers(spark, source_dir):
    """High churn-risk profile rows, largest bill first."""
    return reports.high_risk_customers(_mart(spark, source_dir, "customer_360", write=False))


@_in_utc
def revenue_by_plan(spark, source_dir):
    """Plans ranked by total revenue."""
    return reports.revenue_by_plan(_mart(spark, source_dir, "revenue_analytics", write=False))


@_in_utc
def churn_summary(spark, source_dir):
    """Rows, mean score and lifetime value per churn category."""
    s = silver_all(spark, source_dir)
    return churn_totals.churn_summary(s["customers"], s["subscriptions"], s["plans"], s["billing"],
                                      s["device_inventory"], s["usage_data"], s["service_tickets"], DEFAULT.as_of)


@_in_utc
def usage_profile_matrix(spark, source_dir):
    """Data x voice usage profiles with counts and upgrade candidates."""
    return reports.usage_profile_matrix(_mart(spark, source_dir, "usage_analytics", write=False))


# ------------------------------------------------------------------ rollups

@_in_utc
def customer_usage_30d(spark, source_dir):
    """Trailing thirty-day usage totals per customer."""
    return rollups.customer_usage_30d(silver(spark, source_dir, "usage_data"), DEFAULT.as_of)


@_in_utc
def customer_ticket_rollup(spark, source_dir):
    """Ticket counts and mean resolution hours per customer."""
    return rollups.customer_ticket_rollup(silver(spark, source_dir, "service_tickets")).select(
        "CustomerID", "TotalTickets", "OpenTickets", "HighPriorityTickets",
        "AvgResolutionTimeHours")


@_in_utc
def customer_usage_recency(spark, source_dir):
    """Latest usage date per customer and days since."""
    return rollups.customer_usage_recency(silver(spark, source_dir, "usage_data"), DEFAULT.as_of)


@_in_utc
def top_data_users(spark, source_dir):
    """The hundred heaviest data users of the trailing thirty days."""
    return reports.top_data_users(customer_usage_30d(spark, source_dir))


# ------------------------------------------------------- operational reports

@_in_utc
def revenue_by_month(spark, source_dir):
    """Billed, collected and outstanding per billing month, each bill once."""
    return reports.revenue_by_month(current_silver(spark, source_dir, "billing"))


@_in_utc
def overdue_aging(spark, source_dir):
    """Overdue bills by days-past-due bucket."""
    return reports.overdue_aging(current_silver(spark, source_dir, "billing"), DEFAULT.as_of)


@_in_utc
def plan_subscriber_counts(spark, source_dir):
    """Lines, active lines and active customers per plan, from current lines."""
    return reports.plan_subscriber_counts(_current(spark, source_dir, "subscriptions"),
                                          silver(spark, source_dir, "plans"))


@_in_utc
def city_coverage_counts(spark, source_dir):
    """Towers and customers per city, each counted once."""
    return reports.city_coverage_counts(silver(spark, source_dir, "network_towers"),
                                        silver(spark, source_dir, "customers"))


@_in_utc
def sla_breaches(spark, source_dir):
    """Closed ticket rows judged against their priority's limit."""
    return reports.sla_breaches(silver(spark, source_dir, "service_tickets"))


@_in_utc
def agent_workload(spark, source_dir):
    """Tickets and resolution hours per agent, each ticket once."""
    return reports.agent_workload(current_silver(spark, source_dir, "service_tickets"))


@_in_utc
def device_upgrade_candidates(spark, source_dir):
    """Assigned devices due for an upgrade."""
    return reports.device_upgrade_candidates(silver(spark, source_dir, "device_inventory"),
                                             DEFAULT.as_of)


# ----------------------------------------------------------------- profiles

@_in_utc
def orphan_references(spark, source_dir):
    """References to missing parents, per relationship."""
    return profiling.orphan_references(read_sources(spark, source_dir))


@_in_utc
def duplicate_keys(spark, source_dir):
    """Null, repeated keys and exact repeats per raw table."""
    return profiling.duplicate_keys(read_sources(spark, source_dir))


@_in_utc
def column_null_profile(spark, source_dir):
    """NULLs and distinct values of every raw column."""
    return profiling.column_null_profile(read_sources(spark, source_dir))


@_in_utc
def schema_conformance(spark, source_dir):
    """Columns the cleansers read, as delivered by each source."""
    return profiling.schema_conformance(spark, read_sources(spark, source_dir))


# ------------------------------------------------------------ current state

def _upsert_current(spark, source_dir, name):
    d = descriptor(name)
    return upsert_latest(spark, read_source(spark, source_dir, name), target_for(spark, source_dir),
                         f"{name}_current", d.primary_key,
                         comment=f"Current state: latest version of each {d.primary_key}")


@_in_utc
def customers_current(spark, source_dir):
    """Latest version of each customer, merged into a current-state table."""
    return _upsert_current(spark, source_dir, "customers")


@_in_utc
def subscriptions_current(spark, source_dir):
    """Latest version of each line, merged into a current-state table."""
    return _upsert_current(spark, source_dir, "subscriptions")


@_in_utc
def billing_current(spark, source_dir):
    """Latest version of each bill, merged into a current-state table."""
    return _upsert_current(spark, source_dir, "billing")


@_in_utc
def tickets_current(spark, source_dir):
    """Latest version of each ticket, merged into a current-state table."""
    return _upsert_current(spark, source_dir, "service_tickets")


@_in_utc
def customer_history(spark, source_dir):
    """Customer versions as validity intervals, merged into a history table."""
    return merge_history(spark, read_source(spark, source_dir, "customers"),
                         target_for(spark, source_dir), "customers_history", "CustomerID",
                         comment="Customer change history with validity intervals")


@_in_utc
def usage_dedup(spark, source_dir):
    """Usage rows with exact re-sent repeats removed."""
    return versions.exact_dedup(read_source(spark, source_dir, "usage_data"))


def _current_inputs(spark, source_dir, params=DEFAULT):
    versioned = ("customers", "subscriptions", "billing", "service_tickets")
    return _OnDemand(lambda name: current_silver(spark, source_dir, name, params)
                     if name in versioned else silver(spark, source_dir, name, params))


@_in_utc
def customer_profile_current(spark, source_dir):
    """The customer profile built from current versions of customers, lines, bills, tickets."""
    s = _current_inputs(spark, source_dir)
    return marts.customer_360(s["customers"], s["subscriptions"], s["plans"], s["billing"],
                              s["device_inventory"], s["usage_data"], s["service_tickets"],
                              DEFAULT.as_of, DEFAULT.refresh_ts)


@_in_utc
def churn_risk_current(spark, source_dir):
    """Churn scoring built from current versions of customers, lines, bills, tickets."""
    s = _current_inputs(spark, source_dir)
    return marts.churn_risk_analysis(s["customers"], s["subscriptions"], s["plans"], s["billing"],
                                     s["device_inventory"], s["usage_data"],
                                     s["service_tickets"], DEFAULT.as_of, DEFAULT.refresh_ts)


# ------------------------------------------------------------------ quality

@_in_utc
def expectation_metrics(spark, source_dir):
    """Passed and failed input rows per dataset and rule (31 rules)."""
    parts = [expectation_counts(c.project(read_source(spark, source_dir, c.source), DEFAULT.as_of),
                                c.rules) for c in CLEANSERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("ord")


@_in_utc
def rejected_rows(spark, source_dir):
    """Every input row a drop rule removes, stored in a quarantine table."""
    parts = [rejected(c.project(read_source(spark, source_dir, c.source), DEFAULT.as_of),
                      c.rules, descriptor(c.source).primary_key) for c in CLEANSERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialize_table(spark, out, target_for(spark, source_dir), "rejected_rows",
                             "Quarantine: input rows removed by drop rules", {"quality": "quarantine"})


@_in_utc
def lineage_stamp(spark, source_dir):
    """Device inventory with lineage columns appended."""
    return bronze(spark, source_dir, "device_inventory")


# ----------------------------------------------------------------- refreshes

def _file_reader(spark, source_dir):
    return lambda d: read_source(spark, source_dir, d.name)


BRONZE_REPORT = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("bronze_table", T.StringType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_written", T.LongType())])
SILVER_REPORT = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("rows_in", T.LongType()),
    T.StructField("rows_kept", T.LongType()), T.StructField("rows_dropped", T.LongType()),
    T.StructField("warned_rows", T.LongType())])
GOLD_REPORT = T.StructType([T.StructField("mart", T.StringType()),
                            T.StructField("row_count", T.LongType())])
TABLE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("row_count", T.LongType())])


@_in_utc
def bronze_ingest(spark, source_dir):
    """Land the eight sources as bronze tables; rows read and written per source."""
    rows = refresh.land_bronze(spark, _file_reader(spark, source_dir),
                               target_for(spark, source_dir), DEFAULT)
    return spark.createDataFrame(rows, BRONZE_REPORT)


@_in_utc
def silver_refresh(spark, source_dir):
    """Write the eight silver tables; rows in, kept, dropped and warned per dataset."""
    sources = {d.name: bronze(spark, source_dir, d.name) for d in SOURCES}
    report, _ = refresh.refresh_silver(spark, sources, target_for(spark, source_dir), DEFAULT)
    return spark.createDataFrame(report, SILVER_REPORT)


@_in_utc
def gold_refresh(spark, source_dir):
    """Rebuild the seven marts from stored silver tables; rows per mart."""
    target = target_for(spark, source_dir)
    sources = {d.name: bronze(spark, source_dir, d.name) for d in SOURCES}
    refresh.refresh_silver(spark, sources, target, DEFAULT)
    stored = {c.source: spark.table(target.table(c.silver_table)) for c in CLEANSERS}
    return spark.createDataFrame(refresh.refresh_gold(spark, stored, target, DEFAULT), GOLD_REPORT)


@_in_utc
def full_refresh(spark, source_dir):
    """Land, clean and rebuild all 23 tables; rows per written table."""
    tables, _ = refresh.full_refresh(spark, _file_reader(spark, source_dir),
                                     target_for(spark, source_dir), DEFAULT)
    return spark.createDataFrame(tables, TABLE_REPORT)


CHANGE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("layer", T.StringType()),
    T.StructField("rows_before", T.LongType()), T.StructField("row_count", T.LongType())])
#: Groups of customers whose rows are stored together, in tables that are changed in place.
CUSTOMER_SLOTS = 16


def change_report(spark: SparkSession, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    """Rows of each refreshed table before and after a change."""
    rows = [(name, layer, before[name], after[name]) for name, layer in maintenance.table_layers()]
    return spark.createDataFrame(rows, CHANGE_REPORT)


@_in_utc
def customer_erasure(spark, source_dir):
    """Refresh all tables, then erase the customers whose accounts are closed; rows per table before and after."""
    named = target_for(spark, source_dir, "cellwise_erasure")
    target = Target(named.namespace, named.location, CUSTOMER_SLOTS)
    refresh.full_refresh(spark, _file_reader(spark, source_dir), target, DEFAULT)
    before = maintenance.count_rows(spark, target)
    closed = _current(spark, source_dir, "customers").filter("AccountStatus = 'Closed'")
    maintenance.erase_customers(spark, target, closed, DEFAULT)
    return change_report(spark, before, maintenance.count_rows(spark, target))


# ------------------------------------------------------------- approximate

@_in_utc
def approx_active_customers_by_city(spark, source_dir):
    """Estimated distinct active customers per city."""
    from cellwise.operators.approx import approx_active_customers_by_city as run
    return run(silver(spark, source_dir, "customers"))


@_in_utc
def approx_resolution_quantiles(spark, source_dir):
    """Estimated resolution-hour quantiles per issue type and priority."""
    from cellwise.operators.approx import approx_resolution_quantiles as run
    return run(silver(spark, source_dir, "service_tickets"))


@_in_utc
def approx_heavy_usage_customers(spark, source_dir):
    """Customers producing a large share of usage rows, estimated."""
    from cellwise.operators.approx import approx_heavy_usage_customers as run
    return run(silver(spark, source_dir, "usage_data"))


# ------------------------------------------------------------------ models

MODEL_METRICS = T.StructType([T.StructField("model", T.StringType()),
                              T.StructField("metric", T.StringType()),
                              T.StructField("value", T.DoubleType())])


def _save_metrics(spark, target: Target, name: str, result) -> None:
    rows = [(name, k, float(v)) for k, v in result.metrics.items() if v is not None]
    materialize_table(spark, spark.createDataFrame(rows, MODEL_METRICS), target,
                      f"{name}_metrics", f"Evaluation of the {name} model", {"quality": "model"})


@_in_utc
def churn_propensity_model(spark, source_dir):
    """Learned probability that a customer is inactive; model and holdout ROC area saved."""
    from cellwise.operators.models import churn_propensity
    target = target_for(spark, source_dir)
    result = churn_propensity(
        _current(spark, source_dir, "customers"), _current(spark, source_dir, "subscriptions"),
        current_silver(spark, source_dir, "billing"), silver(spark, source_dir, "usage_data"),
        current_silver(spark, source_dir, "service_tickets"),
        silver(spark, source_dir, "device_inventory"), DEFAULT.as_of,
        target.path("models/churn_propensity"))
    _save_metrics(spark, target, "churn_propensity", result)
    return materialize_table(spark, result.predictions, target, "churn_propensity_scores",
                             "Churn propensity per customer", {"quality": "model"})


@_in_utc
def resolution_time_model(spark, source_dir):
    """Learned resolution hours per ticket; model and holdout errors saved."""
    from cellwise.operators.models import resolution_time
    tickets = current_silver(spark, source_dir, "service_tickets").filter(
        (F.col("IsClosed") == F.lit(True)) & (F.col("ResolutionTimeHours") > 0))
    target = target_for(spark, source_dir)
    result = resolution_time(tickets, target.path("models/resolution_time"))
    _save_metrics(spark, target, "resolution_time", result)
    materialize_table(spark, result.extra["agent_effects"], target, "resolution_time_agent_effects",
                      "Agent encoding used by the resolution time model", {"quality": "model"})
    return materialize_table(spark, result.predictions, target, "resolution_time_predictions",
                             "Predicted resolution hours of held-out tickets", {"quality": "model"})


# ------------------------------------------------------------ added reports

@_in_utc
def customer_churn_rollup(spark, source_dir):
    """Per-customer churn summary without forming the line x bill x device fan-out."""
    s = silver_all(spark, source_dir)
    return marts.customer_churn_rollup(s["customers"], s["subscriptions"], s["plans"], s["billing"],
                                       s["device_inventory"], s["usage_data"], s["service_tickets"],
                                       DEFAULT.as_of)


@_in_utc
def payment_method_mix_by_month(spark, source_dir):
    """Bills and amounts per payment method and billing month, each bill once."""
    return reports.payment_method_mix_by_month(current_silver(spark, source_dir, "billing"))


@_in_utc
def plan_overage_summary(spark, source_dir):
    """Customers over their plan's monthly data and voice allowances, per plan and month."""
    return reports.plan_overage_summary(silver(spark, source_dir, "usage_data"),
                                        _current(spark, source_dir, "subscriptions"),
                                        silver(spark, source_dir, "plans"))


@_in_utc
def ticket_reopen_rate(spark, source_dir):
    """Tickets closed in one version and open again in a later one, per issue type."""
    return reports.ticket_reopen_rate(read_source(spark, source_dir, "service_tickets"))


@_in_utc
def line_status_transitions(spark, source_dir):
    """Subscription lines moving between statuses, per month."""
    return reports.line_status_transitions(read_source(spark, source_dir, "subscriptions"))


# -------------------------------------------------------- revenue assurance

FIRST_MONTH = dt.date(2023, 1, 1)       # when the operator's activity begins


@_in_utc
def payment_reconciliation(spark, source_dir):
    """Money received per bill against the amount booked; payments without a bill id are set aside."""
    target = target_for(spark, source_dir)
    refresh.land_bronze(spark, _file_reader(spark, source_dir), target, DEFAULT, (PAYMENTS,))
    payments = spark.table(target.table(PAYMENTS.bronze_table))
    materialize_table(spark, assurance.single_payments(payments.filter("BillingID IS NULL")), target,
                      "unassigned_payments", "Quarantine: payments that name no bill", {"quality": "quarantine"})
    return assurance.payment_reconciliation(payments, _current(spark, source_dir, "billing"))


@_in_utc
def collection_speed(spark, source_dir):
    """Days to pay and amounts collected within 30, 60 and 90 days, per billing month."""
    return assurance.collection_speed(read_source(spark, source_dir, "payments"),
                                      _current(spark, source_dir, "billing"), DEFAULT.as_of)


@_in_utc
def customer_lifetime_billing(spark, source_dir):
    """Billed, collected and outstanding totals per customer, each bill once."""
    return assurance.customer_lifetime_billing(_current(spark, source_dir, "customers"),
                                               current_silver(spark, source_dir, "billing"), DEFAULT.as_of)


@_in_utc
def unbilled_usage(spark, source_dir):
    """Lines used in a month without a bill, with the plan price at stake."""
    return assurance.unbilled_usage(read_source(spark, source_dir, "usage_data"),
                                    _current(spark, source_dir, "billing"),
                                    _current(spark, source_dir, "subscriptions"),
                                    read_source(spark, source_dir, "plans"))


@_in_utc
def recurring_revenue_movement(spark, source_dir):
    """Monthly recurring revenue with what new lines added and ended lines took away."""
    return assurance.recurring_revenue_movement(_current(spark, source_dir, "subscriptions"),
                                                read_source(spark, source_dir, "plans"), FIRST_MONTH, DEFAULT.as_of)


@_in_utc
def best_plan_per_line(spark, source_dir):
    """The cheapest plan that would have covered each active line's last three months."""
    return assurance.best_plan_per_line(_current(spark, source_dir, "subscriptions"), usage_dedup(spark, source_dir),
                                        read_source(spark, source_dir, "plans"), DEFAULT.as_of)


# --------------------------------------------------- accounts, towers, feeds

@_in_utc
def linked_accounts(spark, source_dir):
    """Groups of accounts that share an e-mail address, phone number or handset."""
    return link_accounts(read_source(spark, source_dir, "customers"),
                         read_source(spark, source_dir, "device_inventory"))


@_in_utc
def coverage_by_distance(spark, source_dir):
    """Each located customer's nearest operating tower and nearest 5G tower."""
    return nearest_towers(read_source(spark, source_dir, "customer_locations"),
                          read_source(spark, source_dir, "network_towers"))


@_in_utc
def usage_lateness(spark, source_dir):
    """How many days after their date usage records arrive, per month."""
    return reports.usage_lateness(read_source(spark, source_dir, "usage_data"),
                                  read_source(spark, source_dir, "usage_arrivals"))


@_in_utc
def churn_propensity_by_segment(spark, source_dir):
    """Learned churn probability, actual inactivity and rule-based risk per price segment and city."""
    s = _current_inputs(spark, source_dir)
    by_rules = marts.customer_churn_rollup(s["customers"], s["subscriptions"], s["plans"], s["billing"],
                                           s["device_inventory"], s["usage_data"], s["service_tickets"],
                                           DEFAULT.as_of)
    return reports.churn_propensity_by_segment(
        churn_propensity_model(spark, source_dir), _current(spark, source_dir, "customers"),
        _current(spark, source_dir, "subscriptions"), read_source(spark, source_dir, "plans"), by_rules)


# ---------------------------------------------------------------- histories

@_in_utc
def bill_audit(spark, source_dir):
    """Every bill checked against the line version and plan price in force on its date."""
    return line_histories.bill_audit(_current(spark, source_dir, "billing"),
                                     read_source(spark, source_dir, "subscriptions"),
                                     read_source(spark, source_dir, "plans"))


@_in_utc
def idle_periods(spark, source_dir):
    """Periods of more than a week in which a line was not used, past and open ones."""
    return line_histories.idle_periods(silver(spark, source_dir, "usage_data"),
                                       _current(spark, source_dir, "subscriptions"), DEFAULT.as_of)


@_in_utc
def line_survival_by_plan(spark, source_dir):
    """Share of each plan's lines still running after so many days, lines without an end included."""
    return line_histories.line_survival_by_plan(_current(spark, source_dir, "subscriptions"), DEFAULT.as_of)


@_in_utc
def customer_timeline(spark, source_dir):
    """Everything that happened to each customer in one dated history."""
    return line_histories.customer_timeline(
        *[_current(spark, source_dir, name) for name in ("customers", "subscriptions", "billing")],
        read_source(spark, source_dir, "payments"), _current(spark, source_dir, "service_tickets"),
        read_source(spark, source_dir, "device_inventory"), DEFAULT.as_of)


@_in_utc
def revenue_cube(spark, source_dir):
    """Bills, amounts and customers by month, plan, state and city, with every subtotal."""
    return line_histories.revenue_cube(current_silver(spark, source_dir, "billing"),
                                       _current(spark, source_dir, "subscriptions"),
                                       _current(spark, source_dir, "customers"))
