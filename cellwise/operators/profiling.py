"""Profiles of the raw source tables.

These reports look at the delivered data the refresh itself never checks:
whether each source has the columns the cleansers read, how keys repeat,
how many values are NULL or distinct per column, and which references point
at parents that do not exist.  Each is computed by Spark aggregations over
the whole tables; only schemas (metadata) are inspected on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.operators.cleansers import CLEANSERS, source_columns_read


class SchemaMismatch(ValueError):
    """A source lacks a column that a cleanser reads."""


CONFORMANCE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()), T.StructField("found_type", T.StringType()),
    T.StructField("status", T.StringType())])


def conformance_rows(sources: Mapping[str, DataFrame]) -> list[tuple]:
    """(table, column, expected, found, status) for every column a cleanser reads."""
    rows = []
    for c in CLEANSERS:
        if c.source not in sources:
            continue
        found = {f.name.lower(): f.dataType.simpleString() for f in sources[c.source].schema.fields}
        for column, expected in source_columns_read(c.source):
            got = found.get(column.lower())
            status = "missing" if got is None else ("ok" if got == expected else "cast")
            rows.append((c.source, column, expected, got, status))
    return rows


def schema_conformance(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Check each source against the columns and types its cleanser reads.

    ``status`` is ``missing`` when the column is absent, ``ok`` when the
    delivered type equals the cleansed type and ``cast`` otherwise.
    """
    return spark.createDataFrame(conformance_rows(sources), CONFORMANCE_SCHEMA)


def assert_conformant(sources: Mapping[str, DataFrame]) -> None:
    """Raise before any write when a source lacks a column a cleanser reads."""
    missing = [(t, c) for t, c, _, _, s in conformance_rows(sources) if s == "missing"]
    if missing:
        listed = ", ".join(f"{t}.{c}" for t, c in missing)
        raise SchemaMismatch(f"source columns missing: {listed}")


def key_repetition(name: str, df: DataFrame) -> DataFrame:
    """Null, distinct and repeated keys and exact repeated rows of one table.

    The key is the table's first column.  Rows are first grouped over all
    columns (NULL equal to NULL), which collapses exact repeats map-side,
    then per key.
    """
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(key).agg(F.sum("n").alias("rows"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.sum("rows").alias("Rows"),
        F.coalesce(F.sum(F.when(~has_key, F.col("rows"))), F.lit(0)).alias("NullKeys"),
        F.count_if(has_key).alias("DistinctKeys"),
        F.count_if(has_key & (F.col("rows") > 1)).alias("RepeatedKeys"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("ExactRepeats"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("Rows", "NullKeys", "DistinctKeys", "RepeatedKeys", "ExactRepeats")])


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``key_repetition`` for every table, one row per table."""
    return reduce(DataFrame.unionByName, [key_repetition(n, df) for n, df in tables.items()])


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of one table.

    Each row becomes one narrow (column, value) pair per column.  Equal pairs
    are counted where they are read, so a value that most rows share is
    shuffled once per task, and no row is shuffled whole.
    """
    def text(field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0)      # makes -0.0 and 0.0 one value
        return value.cast("string")

    values = df.select(F.posexplode(F.array(*[text(f) for f in df.schema])).alias("place", "value"))
    counted = (values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("place").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")))
                                     .alias("nulls"), F.count("value").alias("distinct_values")))
    columns = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "place int, column_name string")
    filled = columns.join(counted, "place", "left").na.fill(0, ["rows", "nulls", "distinct_values"])
    return filled.select(F.lit(name).alias("table_name"), "column_name", F.col("rows").alias("Rows"),
                         F.col("nulls").alias("Nulls"), F.col("distinct_values").alias("DistinctValues"),
                         F.expr("CAST(nulls AS DOUBLE) / NULLIF(rows, 0)").alias("NullFraction"))


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` for every table."""
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables.items()])


# Child column -> parent column of each reference between the source tables.
REFERENCES = (
    ("subscriptions", "CustomerID", "customers", "CustomerID"),
    ("billing", "CustomerID", "customers", "CustomerID"),
    ("usage_data", "CustomerID", "customers", "CustomerID"),
    ("service_tickets", "CustomerID", "customers", "CustomerID"),
    ("device_inventory", "CustomerID", "customers", "CustomerID"),
    ("subscriptions", "PlanID", "plans", "PlanID"),
    ("billing", "SubscriptionID", "subscriptions", "SubscriptionID"),
    ("usage_data", "SubscriptionID", "subscriptions", "SubscriptionID"),
)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relationship: str) -> DataFrame:
    """Rows and distinct values of ``child_col`` with no matching parent value.

    The child side is counted per value before the anti join, so a value
    held by a large share of rows is one row in the join.
    """
    per_value = (child.filter(F.col(child_col).isNotNull())
                 .groupBy(F.col(child_col).alias("ref")).agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(parent_col).alias("ref")).filter(F.col("ref").isNotNull()).distinct()
    missing = per_value.join(parents, "ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("OrphanRows"),
                       F.count(F.lit(1)).cast("bigint").alias("OrphanKeys")) \
        .select(F.lit(relationship).alias("relationship"), "OrphanRows", "OrphanKeys")


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts for every reference between the source tables."""
    parts = [orphans(tables[c], cc, tables[p], pc, f"{c}.{cc}") for c, cc, p, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts)
