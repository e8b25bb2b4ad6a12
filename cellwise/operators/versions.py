"""Versioned source rows: current state, change history and exact repeats.

Customers, lines, bills and tickets arrive as one row per version with a
``LastModified`` time; rows equal in key and version are copies.  The
current state keeps the latest version of every key.  It is computed with
one grouped ``max`` over a struct led by the version column, which Spark
combines map-side, so a key with many versions never lands whole in one
task and the choice is deterministic even among exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = "LastModified"


def latest_versions(df: DataFrame, key: str, version: str = VERSION) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version``.

    Columns and their order are kept.  Rows with a NULL key are left out.
    """
    others = [c for c in df.columns if c not in (key, version)]
    picked = (df.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("__row")))
    return picked.select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c)
                           for c in df.columns])


def current_values(df: DataFrame, key: str, version: str = VERSION) -> DataFrame:
    """The same rows as ``latest_versions``, column by column, for reports.

    Each column is an aggregate of its own, so those a report never uses drop
    out of the plan and of the scan.  Rows equal in key and version must be
    copies, as the versioned sources promise.
    """
    latest = [F.max(version).alias(version) if c == version else F.max_by(c, version).alias(c)
              for c in df.columns if c != key]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*latest).select(*df.columns)


def merge_latest(stored: DataFrame | None, incoming: DataFrame, key: str,
                 version: str = VERSION) -> DataFrame:
    """The current state after merging ``incoming`` versions into ``stored``.

    A stored row is replaced only by a strictly newer version; a new key is
    inserted; NULL keys are ignored.  Merging the same rows again changes
    nothing.
    """
    rows = incoming if stored is None else stored.unionByName(incoming.select(*stored.columns))
    return latest_versions(rows, key, version)


def distinct_versions(df: DataFrame, key: str, version: str = VERSION) -> DataFrame:
    """One row per distinct (key, version) with a non-NULL key."""
    others = [c for c in df.columns if c not in (key, version)]
    picked = (df.filter(F.col(key).isNotNull())
              .groupBy(key, version)
              .agg(F.max(F.struct(*[F.col(c) for c in others])).alias("__row")))
    return picked.select(*[F.col(c) if c in (key, version) else F.col(f"__row.{c}").alias(c)
                           for c in df.columns])


def change_history(df: DataFrame, key: str, version: str = VERSION) -> DataFrame:
    """Validity intervals per key: one row per distinct version.

    ``ValidFrom`` is the version time, ``ValidTo`` the next greater version
    time of the same key (NULL for the latest) and ``IsCurrent`` marks the
    latest.  A version whose values equal the previous one still gets its
    own row.
    """
    versions = distinct_versions(df, key, version)
    w = Window.partitionBy(key).orderBy(F.col(version))
    if "ValidFrom" in versions.columns:
        versions = versions.drop("ValidFrom", "ValidTo", "IsCurrent")
    return (versions
            .withColumn("ValidFrom", F.col(version))
            .withColumn("ValidTo", F.lead(F.col(version)).over(w))
            .withColumn("IsCurrent", F.col("ValidTo").isNull()))


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equal to NULL).

    Rows that share an id but differ in any value are all kept.
    """
    return df.distinct()
