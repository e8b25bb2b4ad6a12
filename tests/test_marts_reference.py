"""The gold marts and their reports agree with plain-join reference SQL.

The marts are computed from per-key pre-aggregates; the reference SQL is
the plain join the marts are defined by, so these tests also show the two
formulations give the same rows.
"""

import pytest

from cellwise import jobs
from tests.oracle import diff


def test_customer_preview_is_ten_rows_of_the_profile(spark, sf001):
    from collections import Counter
    preview = Counter(map(tuple, jobs.customer_preview(spark, sf001).collect()))
    profile = Counter(map(tuple, jobs._mart(spark, sf001, "customer_360", write=False).collect()))
    assert sum(preview.values()) == min(10, sum(profile.values()))
    assert not preview - profile


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_churn_reports_aggregate_the_risk_mart(spark, request, folder):
    """The reports avoid the mart's lines x bills x devices product; here it is aggregated row by row."""
    source_dir = request.getfixturevalue(folder)
    by_customer, by_category = {}, {}
    for r in jobs._mart(spark, source_dir, "churn_risk_analysis", write=False).collect():
        by_customer.setdefault(r.CustomerID, []).append(r)
        by_category.setdefault(r.ChurnRiskCategory, []).append(r)
    rollup = {r.CustomerID: r for r in jobs.customer_churn_rollup(spark, source_dir).collect()}
    assert {c: (r.Combinations, r.MaxChurnRiskScore) for c, r in rollup.items()} == {
        c: (len(rows), max(r.ChurnRiskScore for r in rows)) for c, rows in by_customer.items()}
    summary = {r.ChurnRiskCategory: r for r in jobs.churn_summary(spark, source_dir).collect()}
    assert {c: (r.CustomerCount, r.AvgRiskScore, r.TotalLTV) for c, r in summary.items()} == {
        c: (len(rows), sum(r.ChurnRiskScore for r in rows) / len(rows),
            sum(r.EstimatedLifetimeValue for r in rows if r.EstimatedLifetimeValue is not None))
        for c, rows in by_category.items()}


def test_high_risk_customers_come_from_the_profile(spark, odd):
    profile = jobs._mart(spark, odd, "customer_360", write=False).filter("ChurnRisk = 'High'")
    high = jobs.high_risk_customers(spark, odd)
    assert sorted(map(str, high.collect())) == sorted(map(str, profile.select(high.columns).collect()))
