"""Revenue assurance, linked accounts, tower distances and late arrivals."""

import math
from decimal import Decimal

import pytest

from cellwise import jobs
from cellwise.operators import assurance_sql as sql
from cellwise.operators.linked_accounts import linked_accounts
from cellwise.operators.nearest_tower import coverage_by_distance
from cellwise.operators.reports import churn_propensity_by_segment
from tests.oracle import diff, duck
from tests.rows import raw

CASES = {
    "payment_reconciliation": sql.PAYMENT_RECONCILIATION_SQL,
    "collection_speed": sql.COLLECTION_SPEED_SQL,
    "unbilled_usage": sql.UNBILLED_USAGE_SQL,
    "recurring_revenue_movement": sql.RECURRING_REVENUE_MOVEMENT_SQL,
    "best_plan_per_line": sql.BEST_PLAN_PER_LINE_SQL,
    "usage_lateness": sql.USAGE_LATENESS_SQL,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    assert diff(getattr(jobs, name)(spark, source_dir), duck(source_dir), CASES[name]) == ""


def test_lifetime_billing_matches_reference_and_months(spark, odd):
    got = jobs.customer_lifetime_billing(spark, odd)
    assert diff(got.drop("Outstanding"), duck(odd), sql.CUSTOMER_LIFETIME_BILLING_SQL) == ""
    sums = ["sum(Bills)", "sum(Billed)", "sum(Collected)", "sum(Outstanding)"]
    assert got.selectExpr(*sums).first() == jobs.revenue_by_month(spark, odd).selectExpr(*sums).first()


def test_payments_without_bill_are_set_aside(spark, odd):
    jobs.payment_reconciliation(spark, odd)
    aside = spark.table(jobs.target_for(spark, odd).table("unassigned_payments"))
    expected = duck(odd).execute("SELECT count(DISTINCT PaymentID) FROM payments WHERE BillingID IS NULL").fetchone()
    assert (aside.count(),) == expected


def test_accounts_are_linked_through_others(spark):
    people = raw(spark, "customers",
                 dict(CustomerID=5, Email="a@example.com", PhoneNumber="555-010-0001"),
                 dict(CustomerID=3, Email=" A@Example.com ", PhoneNumber="555-010-0002"),
                 dict(CustomerID=9, Email="b@example.com", PhoneNumber="(555) 0100002"),
                 dict(CustomerID=7, Email="c@example.com", PhoneNumber="12345"),
                 dict(CustomerID=8, Email="none", PhoneNumber="12345"),
                 dict(CustomerID=None, Email="c@example.com", PhoneNumber=None))
    devices = raw(spark, "device_inventory", dict(CustomerID=9, IMEI="1" * 15), dict(CustomerID=20, IMEI="1" * 15),
                  dict(CustomerID=8, IMEI="1" * 14), dict(CustomerID=7, IMEI="1" * 14))
    assert sorted(map(tuple, linked_accounts(people, devices).collect())) == [
        (3, 3, 4), (5, 3, 4), (9, 3, 4), (20, 3, 4)]


def _distance(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _nearest(place, towers):
    return min(((_distance(place, (t.Latitude, t.Longitude)), t.TowerID) for t in towers), default=(None, None))


def _check_coverage(locations, towers):
    got = {r.CustomerID: r for r in coverage_by_distance(locations, towers).collect()}
    usable = [t for t in towers.filter("TowerID is not null and TowerName is not null and Status = 'Active'"
                                       " and Latitude is not null and Longitude is not null").collect()
              if (t.Latitude, t.Longitude) != (0, 0)]
    places = [p for p in locations.dropna().collect() if (p.Latitude, p.Longitude) != (0, 0)]
    assert sorted(got) == sorted(p.CustomerID for p in places)
    for p in places:
        row = got[p.CustomerID]
        for found, km, sites in ((row.TowerID, row.DistanceKm, usable),
                                 (row.Tower5GID, row.Distance5GKm, [t for t in usable if t.Coverage5G])):
            expected_km, expected = _nearest((p.Latitude, p.Longitude), sites)
            assert found == expected
            assert km == pytest.approx(expected_km, abs=1e-6)


def test_nearest_towers_equal_brute_force(spark, odd):
    _check_coverage(spark.read.parquet(f"{odd}/customer_locations.parquet"),
                    spark.read.parquet(f"{odd}/network_towers.parquet"))


def test_nearest_towers_across_date_line_and_pole(spark):
    places = spark.createDataFrame([(1, 10.0, 179.9), (2, 89.9, 0.0), (3, 10.0, -100.0), (4, 0.0, 0.0), (5, None, 1.0)],
                                   "CustomerID bigint, Latitude double, Longitude double")
    towers = raw(spark, "network_towers",
                 dict(TowerID=1, Latitude=10.0, Longitude=-179.9, Coverage5G=False),
                 dict(TowerID=2, Latitude=10.0, Longitude=170.0, Coverage5G=None),
                 dict(TowerID=3, Latitude=89.8, Longitude=180.0, Coverage5G=False),
                 dict(TowerID=5, Latitude=89.8, Longitude=180.0, Coverage5G=False),
                 dict(TowerID=4, Latitude=10.0, Longitude=-100.0, Status="Planned"))
    _check_coverage(places, towers)


def test_segments_weigh_each_customer_once(spark):
    scores = spark.createDataFrame([(1, 0.2, False), (2, 0.6, True), (3, 0.5, False)],
                                   "CustomerID bigint, ChurnProbability double, InHoldout boolean")
    people = raw(spark, "customers", dict(CustomerID=1, City="A"), dict(CustomerID=2, City="A", AccountStatus="Inactive"),
                 dict(CustomerID=3, City=None))
    lines = raw(spark, "subscriptions", dict(SubscriptionID=1, CustomerID=1, PlanID=1),
                dict(SubscriptionID=2, CustomerID=1, PlanID=2, Status="Inactive"),
                dict(SubscriptionID=3, CustomerID=2, PlanID=1), dict(SubscriptionID=4, CustomerID=2, PlanID=99))
    plans = raw(spark, "plans", dict(PlanID=1, MonthlyPrice=Decimal(70)), dict(PlanID=2, MonthlyPrice=Decimal(95)))
    rules = spark.createDataFrame([(1, "Low"), (2, "Critical")], "CustomerID bigint, WorstChurnRiskCategory string")
    got = {tuple(r) for r in churn_propensity_by_segment(scores, people, lines, plans, rules).collect()}
    assert got == {("Standard", "A", 2, 0.4, 0.5, 0.5), ("Economy", None, 1, 0.5, 0.0, None)}
