"""The refresh jobs: bronze landing, silver cleansing and gold marts.

``full_refresh`` runs the three layers in order.  Each layer reads the
previous layer back from storage, so the lineage of a gold table starts at
the stored silver tables and a failure part way through can simply be rerun:
every table is replaced whole, never appended.

Rule counters are collected while the silver tables are written
(``DataFrame.observe``), so the 31 quality rules cost no extra scan; they are
stored as properties of each silver table (``expectations.<rule>.passed`` /
``.failed``) and returned to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.lineage import stamp_lineage
from cellwise.operators import marts
from cellwise.operators.cleansers import CLEANSERS, Cleanser
from cellwise.operators.profiling import assert_conformant
from cellwise.operators.quality import apply_drop_rules, count_rules, metrics_rows, observe_rules
from cellwise.plans.tables import Target, ensure_namespace, materialize_table, set_table_metadata
from cellwise.settings import RunParams
from cellwise.sources.descriptors import SOURCES, SourceDescriptor

SourceReader = Callable[[SourceDescriptor], DataFrame]

# Tables of one layer are independent; writing several at once keeps the
# cluster busy while small tables are written.
DEFAULT_CONCURRENCY = 4


def _each(fn, items, concurrency: int) -> list:
    """``[fn(x) for x in items]``, running up to ``concurrency`` Spark jobs at a time."""
    items = list(items)
    if concurrency <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(fn, items))

MART_NAMES = ("customer_360", "churn_risk_analysis", "revenue_analytics", "usage_analytics",
              "network_coverage_analysis", "device_lifecycle_management", "support_metrics")


def bronze_properties(d: SourceDescriptor, source_system: str) -> dict[str, str]:
    return {"quality": "bronze", "source_system": source_system, "source_table": d.source_table}


def land_bronze(spark: SparkSession, read: SourceReader, target: Target, params: RunParams,
                descriptors: tuple[SourceDescriptor, ...] = SOURCES,
                concurrency: int = DEFAULT_CONCURRENCY) -> list[tuple]:
    """Write one bronze table per descriptor: every source row and column plus lineage.

    Returns (source_table, bronze_table, rows_read, rows_written) per source.
    Rows read are counted while the table is written, so each source is
    read once; rows written are counted from the stored files' metadata.
    """
    ensure_namespace(spark, target)

    def land(d: SourceDescriptor) -> tuple:
        obs, source = Observation(f"read_{d.name}"), read(d)
        if target.slots:
            rows = source.count()
        else:
            source = source.observe(obs, F.count(F.lit(1)).alias("rows"))
        bronze = stamp_lineage(source, params.refresh_ts, params.source_system, d.source_table)
        stored = materialize_table(spark, bronze, target, d.bronze_table, d.bronze_comment,
                                   bronze_properties(d, params.source_system))
        return (d.source_table, d.bronze_table, rows if target.slots else int(obs.get["rows"]), stored.count())

    return _each(land, descriptors, concurrency)


def write_silver(spark: SparkSession, bronze: DataFrame, c: Cleanser, target: Target,
                 params: RunParams) -> tuple[DataFrame, dict]:
    """Clean one bronze table into its silver table, counting every rule on the way."""
    projected = c.project(bronze, params.as_of)
    if target.slots:
        observed = count_rules(projected, c.rules)
    else:
        projected, obs = observe_rules(projected, c.rules)
    silver = apply_drop_rules(projected, c.rules)
    if c.sort_within:
        silver = silver.sortWithinPartitions(*c.sort_within)
    # The table is first written without rule metadata; the counters fill
    # only once that write has run.
    stored = materialize_table(spark, silver, target, c.silver_table, c.comment, {"quality": "silver"})
    if not target.slots:
        observed = obs.get
    props = {"quality": "silver"}
    for dataset, rule, action, passed, failed in metrics_rows(c.rules, observed):
        props[f"expectations.{rule}.action"] = action
        props[f"expectations.{rule}.passed"] = str(passed)
        props[f"expectations.{rule}.failed"] = str(failed)
    set_table_metadata(spark, target.table(c.silver_table), None, props)
    return stored, observed


def refresh_silver(spark: SparkSession, bronze: Mapping[str, DataFrame], target: Target,
                   params: RunParams, cleansers: tuple[Cleanser, ...] = CLEANSERS,
                   concurrency: int = DEFAULT_CONCURRENCY) -> tuple[list[tuple], list[tuple]]:
    """Write the silver tables.

    Returns the per-dataset report (dataset, rows_in, rows_kept,
    rows_dropped, warned_rows) and the per-rule metrics (dataset, rule,
    action, passed, failed).
    """
    # A missing column stops the run before any table is written.
    assert_conformant({c.source: bronze[c.source] for c in cleansers})
    ensure_namespace(spark, target)
    written = _each(lambda c: write_silver(spark, bronze[c.source], c, target, params)[1],
                    cleansers, concurrency)
    report, metrics = [], []
    for c, observed in zip(cleansers, written):
        rows_in, kept, warned = int(observed["rows"]), int(observed["kept"]), int(observed["warned"])
        report.append((c.rules.dataset, rows_in, kept, rows_in - kept, warned))
        metrics.extend(metrics_rows(c.rules, observed))
    return report, metrics


MART_BUILDERS = {
    "customer_360": (lambda s, a, t: marts.customer_360(
        s["customers"], s["subscriptions"], s["plans"], s["billing"], s["device_inventory"],
        s["usage_data"], s["service_tickets"], a, t), marts.CUSTOMER_360_COMMENT),
    "churn_risk_analysis": (lambda s, a, t: marts.churn_risk_analysis(
        s["customers"], s["subscriptions"], s["plans"], s["billing"], s["device_inventory"],
        s["usage_data"], s["service_tickets"], a, t), marts.CHURN_RISK_COMMENT),
    "revenue_analytics": (lambda s, a, t: marts.revenue_analytics(
        s["plans"], s["subscriptions"], s["customers"], s["billing"], t), marts.REVENUE_COMMENT),
    "usage_analytics": (lambda s, a, t: marts.usage_analytics(
        s["usage_data"], s["customers"], s["subscriptions"], s["plans"], a, t), marts.USAGE_COMMENT),
    "network_coverage_analysis": (lambda s, a, t: marts.network_coverage_analysis(
        s["network_towers"], s["customers"], a, t), marts.COVERAGE_COMMENT),
    "device_lifecycle_management": (lambda s, a, t: marts.device_lifecycle_management(
        s["device_inventory"], a, t), marts.DEVICE_COMMENT),
    "support_metrics": (lambda s, a, t: marts.support_metrics(s["service_tickets"], a, t),
                        marts.SUPPORT_COMMENT),
}


def build_mart(name: str, silver: Mapping[str, DataFrame], params: RunParams) -> tuple[DataFrame, str]:
    """One mart as a lazy DataFrame, with its table comment."""
    builder, comment = MART_BUILDERS[name]
    return builder(silver, params.as_of, params.refresh_ts), comment


def refresh_gold(spark: SparkSession, silver: Mapping[str, DataFrame], target: Target,
                 params: RunParams, names: tuple[str, ...] = MART_NAMES,
                 concurrency: int = DEFAULT_CONCURRENCY) -> list[tuple]:
    """Write the gold marts; returns (mart, row_count) per mart."""
    ensure_namespace(spark, target)

    def write(name: str) -> tuple:
        df, comment = build_mart(name, silver, params)
        stored = materialize_table(spark, df, target, name, comment, {"quality": "gold"})
        return (name, stored.count())

    return _each(write, names, concurrency)


def full_refresh(spark: SparkSession, read: SourceReader, target: Target, params: RunParams,
                 descriptors: tuple[SourceDescriptor, ...] = SOURCES) -> tuple[list[tuple], list[tuple]]:
    """Land, clean and rebuild all 23 tables.

    The source schemas are checked first and the run stops before writing
    anything when a column a cleanser reads is missing.  Returns
    (table_name, layer, row_count) per written table and the rule metrics.
    """
    sources = {d.name: read(d) for d in descriptors}
    assert_conformant(sources)
    bronze_rows = land_bronze(spark, lambda d: sources[d.name], target, params, descriptors)
    bronze = {d.name: spark.table(target.table(d.bronze_table)) for d in descriptors}
    cleansers = tuple(c for c in CLEANSERS if c.source in bronze)
    report, metrics = refresh_silver(spark, bronze, target, params, cleansers)
    silver = {c.source: spark.table(target.table(c.silver_table)) for c in cleansers}
    gold_rows = refresh_gold(spark, silver, target, params)
    tables = [(b, "bronze", n) for _, b, _, n in bronze_rows]
    tables += [(c.silver_table, "silver", kept) for c, (_, _, kept, _, _) in zip(cleansers, report)]
    tables += [(m, "gold", n) for m, n in gold_rows]
    return tables, metrics
