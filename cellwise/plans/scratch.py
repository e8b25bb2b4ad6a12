"""Intermediate results on storage that every executor reaches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellwise.session import shared_scratch


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name for one run under the cluster's shared scratch folder."""
    return f"{shared_scratch(spark)}/scratch/{label}-{uuid.uuid4().hex}"


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run got from ``scratch_folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that survive lost executors instead of
    recomputing everything before them.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
