"""The silver cleansers agree with independent reference SQL, on clean and odd data."""

import pytest

from cellwise import jobs
from cellwise.operators import cleansers_sql as ref
from tests.oracle import diff, duck

CASES = [
    ("customers", ref.CUSTOMERS_SILVER_SQL),
    ("plans", ref.PLANS_SILVER_SQL),
    ("subscriptions", ref.SUBSCRIPTIONS_SILVER_SQL),
    ("billing", ref.BILLING_SILVER_SQL),
    ("usage_data", ref.USAGE_DATA_SILVER_SQL),
    ("service_tickets", ref.SERVICE_TICKETS_SILVER_SQL),
    ("device_inventory", ref.DEVICE_INVENTORY_SILVER_SQL),
    ("network_towers", ref.NETWORK_TOWERS_SILVER_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("source,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_reference(spark, request, folder, source, sql):
    source_dir = request.getfixturevalue(folder)
    got = jobs.silver(spark, source_dir, source)
    assert diff(got, duck(source_dir), sql) == ""
