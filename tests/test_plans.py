"""Physical plans stay JVM-side, avoid pairwise joins and push work into the scans."""

import inspect

import pytest

from cellwise import jobs

LAZY_JOBS = [
    "customer_preview", "high_risk_customers", "revenue_by_plan", "churn_summary", "usage_profile_matrix",
    "customer_usage_30d", "customer_ticket_rollup", "customer_usage_recency", "top_data_users",
    "revenue_by_month", "overdue_aging", "plan_subscriber_counts", "city_coverage_counts", "sla_breaches",
    "agent_workload", "device_upgrade_candidates", "orphan_references", "duplicate_keys",
    "column_null_profile", "usage_dedup", "customer_profile_current", "churn_risk_current",
    "expectation_metrics", "lineage_stamp", "approx_active_customers_by_city",
    "approx_resolution_quantiles", "approx_heavy_usage_customers",
    "customer_churn_rollup", "payment_method_mix_by_month", "plan_overage_summary",
    "ticket_reopen_rate", "line_status_transitions", "collection_speed", "customer_lifetime_billing",
    "unbilled_usage", "recurring_revenue_movement", "best_plan_per_line", "coverage_by_distance", "usage_lateness",
    "bill_audit", "idle_periods", "line_survival_by_plan", "customer_timeline", "revenue_cube",
]
MARTS = ["customer_360", "churn_risk_analysis", "revenue_analytics", "usage_analytics",
         "network_coverage_analysis", "device_lifecycle_management", "support_metrics"]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy(spark, source_dir, name):
    if name in MARTS:
        return jobs._mart(spark, source_dir, name, write=False)
    return getattr(jobs, name)(spark, source_dir)


@pytest.mark.parametrize("name", LAZY_JOBS + MARTS)
def test_plan_has_no_python_or_pairwise_join(spark, tiny, name):
    text = plan_text(_lazy(spark, tiny, name))
    assert not [op for op in FORBIDDEN if op in text]


def test_every_job_is_listed_here_or_stores_a_table():
    listed = set(LAZY_JOBS + MARTS)
    stored = {"customers_silver", "plans_silver", "subscriptions_silver", "billing_silver",
              "usage_data_silver", "service_tickets_silver", "device_inventory_silver",
              "network_towers_silver", "customers_current", "subscriptions_current", "billing_current",
              "tickets_current", "customer_history", "rejected_rows", "bronze_ingest", "silver_refresh",
              "gold_refresh", "full_refresh", "schema_conformance", "churn_propensity_model",
              "resolution_time_model", "churn_propensity_by_segment", "linked_accounts", "payment_reconciliation",
              "customer_erasure"}
    names = {n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == jobs.__name__ and not n.startswith("_")
             and list(inspect.signature(f).parameters) == ["spark", "source_dir"]}
    assert names == listed | stored


def test_trailing_window_reaches_the_usage_scan(spark, tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan_text(jobs._mart(spark, tiny, "usage_analytics", write=False))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in text.splitlines() if "usage_data.parquet" in line]
    assert scans and all("GreaterThanOrEqual(UsageDate,2024-06-01)" in line for line in scans)


def test_coverage_reads_only_the_customer_columns_it_needs(spark, tiny):
    text = plan_text(jobs._mart(spark, tiny, "network_coverage_analysis", write=False))
    customer_scans = [line for line in text.splitlines() if "customers.parquet" in line]
    assert customer_scans
    for line in customer_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "FirstName" not in schema and "Address" not in schema


@pytest.mark.parametrize("name,unused", [
    ("agent_workload", "Description"), ("revenue_by_month", "PaymentMethod"), ("overdue_aging", "PaymentMethod"),
    ("plan_subscriber_counts", "AutoRenew"), ("customer_profile_current", "Description"),
    ("customer_lifetime_billing", "Address"),
])
def test_current_state_reports_read_only_used_columns(spark, tiny, name, unused):
    assert unused not in plan_text(getattr(jobs, name)(spark, tiny))
