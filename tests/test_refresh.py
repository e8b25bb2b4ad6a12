"""The full refresh: 23 tables with metadata, rule counts, reruns and schema refusal."""

import uuid
from collections import Counter

import pytest

from cellwise.operators.cleansers import CLEANSERS
from cellwise.operators.profiling import SchemaMismatch
from cellwise.plans.refresh import full_refresh
from cellwise.plans.tables import Target, table_properties
from cellwise.settings import RunParams
from cellwise.sources.files import read_source

PARAMS = RunParams()


def _reader(spark, source_dir, drop=None):
    def read(d):
        df = read_source(spark, source_dir, d.name)
        return df.drop(drop[1]) if drop and drop[0] == d.name else df
    return read


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def refreshed(spark, tiny, tmp_path_factory):
    target = Target(f"r_{uuid.uuid4().hex[:8]}", str(tmp_path_factory.mktemp("wh")))
    tables, metrics = full_refresh(spark, _reader(spark, tiny), target, PARAMS)
    return target, tables, metrics


def test_writes_23_tables_with_layer_metadata(spark, refreshed):
    target, tables, _ = refreshed
    assert len(tables) == 23
    assert Counter(layer for _, layer, _ in tables) == {"bronze": 8, "silver": 8, "gold": 7}
    for name, layer, rows in tables:
        props = table_properties(spark, target.table(name))
        assert props["quality"] == layer
        assert spark.table(target.table(name)).count() == rows
        if layer == "bronze":
            assert props["source_system"] == PARAMS.source_system
            assert props["source_table"].startswith("dbo.")


def test_bronze_keeps_every_source_row(spark, tiny, refreshed):
    target, tables, _ = refreshed
    rows = dict((n, r) for n, _, r in tables)
    assert rows["usage_data_bronze"] == read_source(spark, tiny, "usage_data").count()
    assert rows["customer_service_tickets_bronze"] == read_source(spark, tiny, "service_tickets").count()


def test_rule_counts_cover_every_input_row(spark, tiny, refreshed):
    target, _, metrics = refreshed
    assert len(metrics) == 31
    inputs = {c.rules.dataset: read_source(spark, tiny, c.source).count() for c in CLEANSERS}
    for dataset, rule, action, passed, failed in metrics:
        assert passed + failed == inputs[dataset]
    silver = {c.rules.dataset: c.silver_table for c in CLEANSERS}
    for dataset, rule, action, passed, failed in metrics:
        props = table_properties(spark, target.table(silver[dataset]))
        assert props[f"expectations.{rule}.passed"] == str(passed)
        assert props[f"expectations.{rule}.failed"] == str(failed)


def test_rerun_leaves_identical_tables(spark, tiny, refreshed):
    target, tables, _ = refreshed
    before = {n: _bag(spark.table(target.table(n))) for n in ("billing_silver", "revenue_analytics",
                                                               "customer_360")}
    again, _ = full_refresh(spark, _reader(spark, tiny), target, PARAMS)
    assert sorted(again) == sorted(tables)
    for n, bag in before.items():
        spark.catalog.refreshTable(target.table(n))
        assert _bag(spark.table(target.table(n))) == bag


def test_missing_column_stops_before_writing(spark, tiny, tmp_path):
    target = Target(f"r_{uuid.uuid4().hex[:8]}", str(tmp_path / "wh"))
    with pytest.raises(SchemaMismatch):
        full_refresh(spark, _reader(spark, tiny, drop=("billing", "DueDate")), target, PARAMS)
    assert not spark.catalog.databaseExists(target.namespace) or not spark.catalog.listTables(target.namespace)
