"""Later deliveries and erasure leave the tables that a full refresh of the remaining rows gives."""

import glob
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellwise.plans import maintenance
from cellwise.plans.refresh import full_refresh
from cellwise.plans.tables import Target, table_properties
from cellwise.settings import RunParams
from cellwise.sources.descriptors import SOURCES
from cellwise.sources.files import read_source

PARAMS = RunParams()


def refreshed(spark, sources, folder, slots=4):
    target = Target(f"m_{uuid.uuid4().hex[:8]}", str(folder / uuid.uuid4().hex), slots)
    full_refresh(spark, lambda d: sources[d.name], target, PARAMS)
    return target


def tables(spark, target):
    for name, _ in maintenance.table_layers():
        spark.catalog.refreshTable(target.table(name))
    return {name: Counter(map(tuple, spark.table(target.table(name)).collect()))
            for name, _ in maintenance.table_layers()}


def rules(spark, target):
    names = [name for name, layer in maintenance.table_layers() if layer == "silver"]
    return {(n, k): v for n in names for k, v in table_properties(spark, target.table(n)).items()
            if k.startswith("expectations.")}


@pytest.fixture(scope="module")
def sources(spark, odd):
    return {d.name: read_source(spark, odd, d.name) for d in SOURCES}


@pytest.fixture(scope="module")
def whole(spark, sources, tmp_path_factory):
    return refreshed(spark, sources, tmp_path_factory.mktemp("whole"), slots=0)


def test_deliveries_equal_a_full_refresh(spark, sources, whole, tmp_path):
    # A delivery of a few customers' rows and some towers; the same one again; and one without rows.
    def late(name, df):
        if "CustomerID" in df.columns:
            return F.coalesce(F.col("CustomerID") % 7 == 3, F.lit(False))
        return F.coalesce(F.col("TowerID") % 5 == 1, F.lit(False)) if name == "network_towers" else F.lit(False)
    target = refreshed(spark, {n: df.filter(~late(n, df)) for n, df in sources.items()}, tmp_path)
    for delivery, part in ((1, {n: df.filter(late(n, df)) for n, df in sources.items()}),) * 2 + (
            (2, {n: df.limit(0) for n, df in sources.items()}),):
        maintenance.apply_delivery(spark, part, target, PARAMS, delivery)
        assert tables(spark, target) == tables(spark, whole)
    assert rules(spark, target) == rules(spark, whole)


def test_erasure_equals_a_refresh_without_the_customers(spark, sources, tmp_path):
    gone = [r[0] for r in sources["customers"].filter("CustomerID % 3 = 1").select("CustomerID").distinct().collect()]
    assert gone
    target = refreshed(spark, sources, tmp_path)
    untouched, properties = tables(spark, target), rules(spark, target)
    maintenance.erase_customers(spark, target, spark.createDataFrame([(-5,), (None,)], "CustomerID long"), PARAMS)
    maintenance.erase_customers(spark, target, spark.createDataFrame([], "CustomerID long"), PARAMS)
    assert tables(spark, target) == untouched
    remaining = {n: df.filter(F.coalesce(~F.col("CustomerID").isin(gone), F.lit(True)))
                 if "CustomerID" in df.columns else df for n, df in sources.items()}
    expected = tables(spark, refreshed(spark, remaining, tmp_path / "rest", slots=0))
    for _ in range(2):
        maintenance.erase_customers(spark, target, spark.createDataFrame([(i,) for i in gone], "CustomerID long"), PARAMS)
        assert tables(spark, target) == expected
    assert rules(spark, target) == properties
    files = glob.glob(f"{target.location}/**/*.parquet", recursive=True)
    held = {i for f in files if "CustomerID" in pq.ParquetFile(f).schema_arrow.names
            for i in pq.ParquetFile(f).read(["CustomerID"]).column(0).to_pylist()}
    assert held and not held & set(gone)


def test_erasure_leaves_other_parts_alone(spark, sources, tmp_path):
    target = refreshed(spark, sources, tmp_path, slots=8)
    one = sources["customers"].filter("CustomerID is not null").select("CustomerID").limit(1)
    before = set(glob.glob(f"{target.path('billing_bronze')}/**/*.parquet", recursive=True))
    maintenance.erase_customers(spark, target, one, PARAMS)
    after = set(glob.glob(f"{target.path('billing_bronze')}/**/*.parquet", recursive=True))
    assert len({f.rsplit("/", 2)[1] for f in before ^ after}) <= 1
