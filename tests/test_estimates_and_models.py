"""Approximate reports stay within their error bounds; learned models beat their baselines."""

import pytest
from pyspark.sql import functions as F

from cellwise import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_active_customers_estimate_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    est = jobs.approx_active_customers_by_city(spark, d)
    exact = (jobs.silver(spark, d, "customers").filter(F.col("AccountStatus") == "Active")
             .groupBy("State", "City").agg(F.countDistinct("CustomerID").alias("exact")))
    joined = est.join(exact, (est.State.eqNullSafe(exact.State)) & (est.City.eqNullSafe(exact.City)), "full")
    assert joined.filter(F.col("exact").isNull() | F.col("ActiveCustomers").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("ActiveCustomers") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantile_estimates_are_group_values_near_the_exact_rank(spark, request, folder):
    d = request.getfixturevalue(folder)
    est = jobs.approx_resolution_quantiles(spark, d)
    closed = (jobs.silver(spark, d, "service_tickets")
              .filter(F.col("IsClosed") & F.col("ResolutionTimeHours").isNotNull())
              .select("IssueType", "Priority", F.col("ResolutionTimeHours").cast("double").alias("h")))
    exact = closed.groupBy("IssueType", "Priority").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("h", F.lit(0.5)).alias("e50"),
        F.percentile("h", F.lit(0.9)).alias("e90"), F.percentile("h", F.lit(0.99)).alias("e99"))
    cond = est.IssueType.eqNullSafe(exact.IssueType) & est.Priority.eqNullSafe(exact.Priority)
    j = est.join(exact, cond, "full").select(est.IssueType, est.Priority, "Rows", "n", "P50", "P90", "P99",
                                             "e50", "e90", "e99").collect()
    assert all(r.Rows == r.n for r in j)
    for r in j:
        for got, want in ((r.P50, r.e50), (r.P90, r.e90), (r.P99, r.e99)):
            assert abs(got - want) <= 0.05 * abs(want) or _rank_close(closed, r, got, want)


def _rank_close(closed, r, got, want):
    g = closed.filter(F.col("IssueType").eqNullSafe(r.IssueType) & F.col("Priority").eqNullSafe(r.Priority))
    below_got = g.filter(F.col("h") < got).count()
    below_want = g.filter(F.col("h") < want).count()
    return abs(below_got - below_want) <= max(1, 0.01 * r.n) + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_usage_customers_meet_the_share_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    usage = jobs.silver(spark, d, "usage_data")
    n = usage.count()
    exact = {r.CustomerID: r["count"] for r in usage.groupBy("CustomerID").count().collect()}
    got = {r.CustomerID: r.EstimatedRows for r in jobs.approx_heavy_usage_customers(spark, d).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact.get(c, 0) >= 0.005 * n for c in got)
    assert all(abs(got[c] - exact.get(c, 0)) <= 0.01 * n for c in got)


def _metrics(spark, d, name):
    t = jobs.target_for(spark, d)
    return {r.metric: r.value for r in spark.table(t.table(f"{name}_metrics")).collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_churn_model_ranks_inactive_customers(spark, request, folder):
    d = request.getfixturevalue(folder)
    scores = jobs.churn_propensity_model(spark, d)
    assert scores.filter((F.col("ChurnProbability") < 0) | (F.col("ChurnProbability") > 1)).count() == 0
    assert scores.filter(F.col("InHoldout") != (F.pmod("CustomerID", F.lit(5)) == 0)).count() == 0
    assert _metrics(spark, d, "churn_propensity")["holdout_roc_auc"] >= 0.75


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolution_model_beats_the_median(spark, request, folder):
    d = request.getfixturevalue(folder)
    preds = jobs.resolution_time_model(spark, d)
    assert preds.filter(F.col("PredictedHours") <= 0).count() == 0
    m = _metrics(spark, d, "resolution_time")
    assert m["holdout_mean_abs_log_error"] <= 0.9 * m["baseline_mean_abs_log_error"]
