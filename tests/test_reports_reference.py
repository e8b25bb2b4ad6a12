"""Rollups, reports, profiles, current state and rule metrics agree with reference SQL."""

import pytest

from cellwise import jobs
from cellwise.operators import cleansers_sql, profiling_sql, reports_sql, rollups_sql, versions_sql
from tests.oracle import diff, duck

CASES = [
    ("customer_usage_30d", rollups_sql.CUSTOMER_USAGE_30D_SQL),
    ("customer_ticket_rollup", rollups_sql.CUSTOMER_TICKET_ROLLUP_SQL),
    ("customer_usage_recency", rollups_sql.CUSTOMER_USAGE_RECENCY_SQL),
    ("top_data_users", rollups_sql.TOP_DATA_USERS_SQL),
    ("revenue_by_month", reports_sql.REVENUE_BY_MONTH_SQL),
    ("overdue_aging", reports_sql.OVERDUE_AGING_SQL),
    ("plan_subscriber_counts", reports_sql.PLAN_SUBSCRIBER_COUNTS_SQL),
    ("city_coverage_counts", reports_sql.CITY_COVERAGE_COUNTS_SQL),
    ("sla_breaches", reports_sql.SLA_BREACHES_SQL),
    ("agent_workload", reports_sql.AGENT_WORKLOAD_SQL),
    ("device_upgrade_candidates", reports_sql.DEVICE_UPGRADE_CANDIDATES_SQL),
    ("duplicate_keys", profiling_sql.DUPLICATE_KEYS_SQL),
    ("column_null_profile", profiling_sql.COLUMN_NULL_PROFILE_SQL),
    ("orphan_references", profiling_sql.ORPHAN_REFERENCES_SQL),
    ("expectation_metrics", cleansers_sql.EXPECTATION_METRICS_SQL),
    ("usage_dedup", versions_sql.USAGE_DEDUP_SQL),
    ("customer_history", versions_sql.CUSTOMER_HISTORY_SQL),
    ("payment_method_mix_by_month", reports_sql.PAYMENT_METHOD_MIX_BY_MONTH_SQL),
    ("plan_overage_summary", reports_sql.PLAN_OVERAGE_SUMMARY_SQL),
    ("ticket_reopen_rate", reports_sql.TICKET_REOPEN_RATE_SQL),
    ("line_status_transitions", reports_sql.LINE_STATUS_TRANSITIONS_SQL),
]

STORED = [
    ("customers_current", versions_sql.CUSTOMERS_CURRENT_SQL),
    ("subscriptions_current", versions_sql.SUBSCRIPTIONS_CURRENT_SQL),
    ("billing_current", versions_sql.BILLING_CURRENT_SQL),
    ("tickets_current", versions_sql.TICKETS_CURRENT_SQL),
    ("rejected_rows", cleansers_sql.REJECTED_ROWS_SQL),
    ("silver_refresh", cleansers_sql.SILVER_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES + STORED, ids=[c[0] for c in CASES + STORED])
def test_matches_reference(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, source_dir)
    assert diff(got, duck(source_dir), sql) == ""
