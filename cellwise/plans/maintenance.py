"""Changes to refreshed tables without a full refresh: later deliveries, and erasure of customers.

Both need a ``Target`` whose tables are stored in parts (``slots`` > 0).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.lineage import stamp_lineage
from cellwise.operators.cleansers import CLEANSERS
from cellwise.operators.profiling import assert_conformant
from cellwise.operators.quality import apply_drop_rules, count_rules, metrics_rows
from cellwise.plans import refresh
from cellwise.plans.parts import CUSTOMER, DELIVERY, SLOT, read_parts, replace_parts, slot_of, write_parts
from cellwise.plans.scratch import discard, scratch_folder
from cellwise.plans.tables import Target, materialize_table, set_table_metadata, table_properties
from cellwise.settings import RunParams
from cellwise.sources.descriptors import SOURCES

#: Marts whose rows each depend on one customer's rows and the plans alone.
CUSTOMER_MARTS = ("customer_360", "churn_risk_analysis")
#: The silver sources of the other marts.
MART_SOURCES = {
    "revenue_analytics": ("plans", "subscriptions", "customers", "billing"),
    "usage_analytics": ("usage_data", "customers", "subscriptions", "plans"),
    "network_coverage_analysis": ("network_towers", "customers"),
    "device_lifecycle_management": ("device_inventory",),
    "support_metrics": ("service_tickets",),
}


def table_layers() -> list[tuple[str, str]]:
    """The refreshed tables with their layers."""
    return ([(d.bronze_table, "bronze") for d in SOURCES] + [(c.silver_table, "silver") for c in CLEANSERS]
            + [(m, "gold") for m in refresh.MART_NAMES])


def count_rows(spark: SparkSession, target: Target) -> dict[str, int]:
    """Rows per refreshed table, counted from the files' metadata."""
    def count(table):
        spark.catalog.refreshTable(target.table(table))
        return spark.table(target.table(table)).count()
    names = [name for name, _ in table_layers()]
    return dict(zip(names, refresh._each(count, names, refresh.DEFAULT_CONCURRENCY)))


def _stored(spark: SparkSession, target: Target, table: str) -> DataFrame:
    return read_parts(spark, target.table(table), target.path(table))


def apply_delivery(spark: SparkSession, sources: Mapping[str, DataFrame], target: Target, params: RunParams,
                   delivery: int) -> None:
    """Add a later delivery, numbered from 1, to the stored bronze, silver and gold tables.

    ``sources`` has the delivered rows of every source, possibly none. Only
    they are stamped and cleaned. Of the customer marts the slots of delivered
    customers are rebuilt, of the others those whose sources got rows. Every
    step replaces what an earlier attempt at the same delivery left, so an
    interrupted or repeated delivery ends in the same tables. Rule counts are
    kept per delivery and summed over all of them.
    """
    assert_conformant(dict(sources))

    def add(c) -> tuple[str, int]:
        d = next(d for d in SOURCES if d.name == c.source)
        bronze = stamp_lineage(sources[d.name], params.refresh_ts, params.source_system, d.source_table)
        write_parts(bronze, target.path(d.bronze_table), target.slots, delivery)
        landed = _stored(spark, target, d.bronze_table).filter(F.col(DELIVERY) == delivery).drop(DELIVERY, SLOT)
        projected = c.project(landed, params.as_of)
        counts = count_rules(projected, c.rules)
        write_parts(apply_drop_rules(projected, c.rules), target.path(c.silver_table), target.slots, delivery)
        _add_rule_counts(spark, target.table(c.silver_table), metrics_rows(c.rules, counts), delivery)
        for table in (d.bronze_table, c.silver_table):
            spark.catalog.refreshTable(target.table(table))
        return c.source, counts["rows"]

    changed = {source for source, rows in refresh._each(add, CLEANSERS, refresh.DEFAULT_CONCURRENCY) if rows}
    silver = {c.source: _stored(spark, target, c.silver_table) for c in CLEANSERS}
    of_customers = {s: df for s, df in silver.items() if CUSTOMER in df.columns}
    slots = set(range(target.slots)) if "plans" in changed else {
        r[0] for source in changed & set(of_customers)
        for r in silver[source].filter(F.col(DELIVERY) == delivery).select(SLOT).distinct().collect()}
    near = {s: (df.filter(F.col(SLOT).isin(sorted(slots))) if s in of_customers else df).drop(DELIVERY, SLOT)
            for s, df in silver.items()}

    def rebuild(mart: str) -> None:
        if mart in CUSTOMER_MARTS and slots:
            write_parts(refresh.build_mart(mart, near, params)[0], target.path(mart), target.slots)
            spark.catalog.refreshTable(target.table(mart))
    refresh._each(rebuild, CUSTOMER_MARTS, refresh.DEFAULT_CONCURRENCY)
    _rebuild_marts(spark, target, params, [m for m, needs in MART_SOURCES.items() if changed & set(needs)])


def _add_rule_counts(spark: SparkSession, table: str, rules: list[tuple], delivery: int) -> None:
    """Store a delivery's rule counts beside the others' and set each rule's totals."""
    known, new = table_properties(spark, table), {}
    for _, rule, _, *counts in rules:
        for outcome, n in zip(("passed", "failed"), counts):
            total = f"expectations.{rule}.{outcome}"
            before = int(known.get(total, 0)) - int(known.get(f"delivery.{delivery}.{rule}.{outcome}", 0))
            new |= {f"delivery.{delivery}.{rule}.{outcome}": str(n), total: str(before + n)}
    set_table_metadata(spark, table, None, new)


def _rebuild_marts(spark: SparkSession, target: Target, params: RunParams, marts: list[str]) -> None:
    silver = {c.source: spark.table(target.table(c.silver_table)) for c in CLEANSERS}

    def rebuild(mart: str) -> None:
        df, comment = refresh.build_mart(mart, silver, params)
        materialize_table(spark, df, target, mart, comment, {"quality": "gold"})
    refresh._each(rebuild, marts, refresh.DEFAULT_CONCURRENCY)


def erase_customers(spark: SparkSession, target: Target, customers: DataFrame, params: RunParams) -> None:
    """Remove every row that carries one of ``customers`` (column ``CustomerID``) from all stored tables.

    Only parts that hold such rows are rewritten; their former files are
    deleted, and so is the working copy. Marts that aggregate over customers
    are rebuilt from what remains. Rows without a customer stay, unknown ids
    change nothing, and an interrupted erasure can be repeated. Comments,
    properties and rule counts stay as they are.
    """
    ids = customers.select(F.col(CUSTOMER).cast("bigint").alias(CUSTOMER)).filter(f"{CUSTOMER} is not null").distinct()
    slots = [r[0] for r in ids.select(slot_of(CUSTOMER, target.slots)).distinct().collect()]
    if not slots:
        return

    def erase(table: str) -> None:
        stored = _stored(spark, target, table)
        if CUSTOMER not in stored.columns:
            return
        near = stored.filter(F.col(SLOT).isin(slots))
        touched = [tuple(r) for r in near.join(ids, CUSTOMER, "left_semi").select(DELIVERY, SLOT).distinct().collect()]
        if not touched:
            return
        hit = F.struct(DELIVERY, SLOT).isin([F.struct(F.lit(d), F.lit(s)) for d, s in touched])
        kept = near.filter(hit).join(ids, CUSTOMER, "left_anti").select(*stored.columns)
        folder = scratch_folder(spark, "kept")
        try:
            kept.write.parquet(folder)
            replace_parts(spark.read.schema(kept.schema).parquet(folder), touched, target.path(table))
        finally:
            discard(spark, folder)
        spark.catalog.refreshTable(target.table(table))

    by_customer = [name for name, _ in table_layers() if name not in MART_SOURCES]
    refresh._each(erase, by_customer, refresh.DEFAULT_CONCURRENCY)
    _rebuild_marts(spark, target, params, list(MART_SOURCES))
