"""File sources: one Parquet table per source, named by the descriptor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.sources.descriptors import SOURCES


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``source_dir`` (``<name>.parquet``).

    The read is lazy; filters and projections of later steps reach the
    Parquet scan.
    """
    return spark.read.parquet(source_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Read several sources (all eight by default) into a name -> DataFrame map."""
    wanted = names or tuple(d.name for d in SOURCES)
    return {n: read_source(spark, source_dir, n) for n in wanted}
