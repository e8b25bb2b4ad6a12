"""Bills against line versions, idle periods, survival, timelines and subtotals (made-up rows)."""

import datetime as dt
from decimal import Decimal

import pytest

from cellwise import jobs
from cellwise.operators import line_histories_sql as sql
from tests.oracle import diff, duck
from tests.rows import empty, silver

CASES = {
    "bill_audit": sql.BILL_AUDIT_SQL,
    "idle_periods": sql.IDLE_PERIODS_SQL,
    "line_survival_by_plan": sql.LINE_SURVIVAL_BY_PLAN_SQL,
    "customer_timeline": sql.CUSTOMER_TIMELINE_SQL,
    "revenue_cube": sql.REVENUE_CUBE_SQL,
}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    assert diff(getattr(jobs, name)(spark, source_dir), duck(source_dir), CASES[name]) == ""


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)
