"""Writing tables into a target namespace.

A ``Target`` names a database and the folder that holds its tables.  Tables
are written as Parquet at ``<location>/<table>`` and registered in the
session catalog, so they can be read by name or by path.  A write replaces
the whole table (never appends), then sets the table comment and properties
again, because an overwrite clears them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellwise.plans.parts import register, write_parts


@dataclass(frozen=True)
class Target:
    """``slots`` > 0 stores tables in parts that can be replaced alone (``cellwise.plans.parts``).

    It must stay the same for the tables' life; about one slot per 10 GB of
    the largest table keeps parts quick to rewrite.
    """

    namespace: str
    location: str
    slots: int = 0

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"


def ensure_namespace(spark: SparkSession, target: Target) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.namespace} LOCATION '{target.location}'")


def _quote(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


def set_table_metadata(spark: SparkSession, name: str, comment: str | None,
                       properties: dict[str, str] | None) -> None:
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(comment)}'")
    if properties:
        props = ", ".join(f"'{_quote(k)}' = '{_quote(str(v))}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def materialize_table(spark: SparkSession, df: DataFrame, target: Target, name: str,
                      comment: str | None = None, properties: dict[str, str] | None = None,
                      partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace table ``name`` in ``target`` with ``df`` and attach its metadata.

    Returns the stored table as a DataFrame.  The write is a full overwrite,
    so rerunning with the same input leaves the same table.
    """
    ensure_namespace(spark, target)
    if target.slots:
        write_parts(df, target.path(name), target.slots, replace_all=True)
        register(spark, target.table(name), df, target.path(name))
        set_table_metadata(spark, target.table(name), comment, properties)
        return spark.table(target.table(name))
    writer = df.write.mode("overwrite").format("parquet").option("path", target.path(name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target.table(name))
    set_table_metadata(spark, target.table(name), comment, properties)
    return spark.table(target.table(name))


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties of a stored table (read from the catalog, not the data)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}
