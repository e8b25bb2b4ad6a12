"""Current-state tables maintained by merging new versions.

A current-state table holds the latest version of every key.  It is stored
partitioned by a hash bucket of the key, so a merge rewrites only the
buckets its batch touches (rows stay spread over the tasks of the preceding
aggregation; no bucket is funnelled through one task): the stored rows of those buckets are read (the
semi join on the bucket column prunes the rest), unioned with the batch,
reduced to the latest version per key, checkpointed to cut the lineage
from the table being replaced, and written back with dynamic partition
overwrite.  Merging a batch twice leaves the same table, and a stored row
is only replaced by a strictly newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators.versions import VERSION, latest_versions
from cellwise.plans.tables import (
    Target, ensure_namespace, materialize_table, set_table_metadata, table_properties,
)
from cellwise.session import ensure_checkpoint_dir

BUCKET = "__key_bucket"


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def _overwrite_partitions(spark: SparkSession, df: DataFrame, target: Target, name: str,
                          partition_col: str) -> None:
    """Replace the partitions that ``df`` holds and leave the others.

    The mode is set on this write alone, so whatever the session's mode is,
    or becomes meanwhile, untouched partitions stay.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target.path(name)))
    spark.sql(f"ALTER TABLE {target.table(name)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(target.table(name))


BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = 4096


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df`` from file and plan statistics (no data read)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


DEFAULT_BUCKETS = 64


def bucket_count(df: DataFrame) -> int:
    """Buckets for a new current-state table: about 256 MB of input each, 4 to 4096.

    An input whose size Spark cannot estimate (it then reports
    ``spark.sql.defaultSizeInBytes``) gets ``DEFAULT_BUCKETS``.
    """
    size = estimated_bytes(df)
    unknown = int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1)))
    if size >= unknown:
        return DEFAULT_BUCKETS
    return max(4, min(MAX_BUCKETS, -(-size // BUCKET_BYTES)))


def upsert_latest(spark: SparkSession, batch: DataFrame, target: Target, name: str, key: str,
                  version: str = VERSION, buckets: int | None = None,
                  comment: str | None = None) -> DataFrame:
    """Merge ``batch`` versions into current-state table ``name``; returns the table.

    Rows with a NULL key are ignored.  The first call creates the table with
    ``buckets`` hash buckets (sized from the batch when not given) and
    records the count; later merges use the recorded count.
    """
    ensure_namespace(spark, target)
    table = target.table(name)
    exists = spark.catalog.tableExists(table)
    if exists:
        recorded = table_properties(spark, table).get("merge_buckets")
        buckets = int(recorded) if recorded else (buckets or DEFAULT_BUCKETS)
    elif buckets is None:
        buckets = bucket_count(batch)
    incoming = with_bucket(batch.filter(F.col(key).isNotNull()), key, buckets)
    props = {"quality": "current", "merge_key": key, "version_column": version,
             "merge_buckets": str(buckets)}
    if not exists:
        materialize_table(spark, latest_versions(incoming, key, version),
                          target, name, comment, props, partition_by=(BUCKET,))
    else:
        spark.catalog.refreshTable(table)
        stored = spark.table(table)
        touched = incoming.select(BUCKET).distinct()
        merged = latest_versions(
            stored.join(touched, BUCKET, "left_semi").unionByName(incoming.select(*stored.columns)),
            key, version)
        ensure_checkpoint_dir(spark)
        merged = merged.select(*stored.columns)
        _overwrite_partitions(spark, merged.checkpoint(eager=True), target, name, BUCKET)
        set_table_metadata(spark, table, comment, props)
    return current_table(spark, target, name)


def current_table(spark: SparkSession, target: Target, name: str) -> DataFrame:
    """The stored current state without its bucket column."""
    spark.catalog.refreshTable(target.table(name))
    return spark.table(target.table(name)).drop(BUCKET)


LAST_BATCH = "__last_batches"   # per stream, the last batch applied to the row


def batch_applied(batches: F.Column, stream: str, batch_id: int) -> F.Column:
    """Whether a row that carries ``LAST_BATCH`` already holds this batch of this stream."""
    return F.coalesce(F.try_element_at(batches, F.lit(stream)) >= F.lit(batch_id), F.lit(False))


def _add_nullable(a: F.Column, b: F.Column) -> F.Column:
    """Sum of the non-NULL operands; NULL when both are NULL."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


PART = "__part"


def _with_part(df: DataFrame, partition: F.Column) -> DataFrame:
    return df.withColumn(PART, partition)


def merge_sums(spark: SparkSession, partial: DataFrame, target: Target, name: str,
               keys: tuple[str, ...], sums: tuple[str, ...], batch_id: int,
               partition: F.Column, stream: str) -> None:
    """Add a batch's per-key partial sums into a stored totals table, exactly once.

    The table is partitioned by ``partition`` (an expression of the keys,
    stored as ``__part``) and each row remembers the last batch that each
    ``stream`` applied to it, so replaying a batch after a failure leaves
    rows it already updated unchanged, while a new stream, whose batches
    count from 0 again, adds its own.  Only partitions the batch touches are read and rewritten.
    Sums ignore NULLs and stay NULL while every added value is NULL.
    """
    ensure_namespace(spark, target)
    table = target.table(name)
    incoming = _with_part(partial, partition).withColumn(
        LAST_BATCH, F.create_map(F.lit(stream), F.lit(batch_id).cast("long")))
    if not spark.catalog.tableExists(table):
        materialize_table(spark, incoming, target, name, None,
                          {"quality": "streaming"}, partition_by=(PART,))
        return
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    touched = incoming.select(PART).distinct()
    s = stored.join(touched, PART, "left_semi").alias("s")
    p = incoming.alias("p")
    joined = s.join(p, list(keys), "full")
    before = F.coalesce(F.col(f"s.{LAST_BATCH}"), F.create_map().cast("map<string,bigint>"))
    applied = batch_applied(before, stream, batch_id)
    types = dict((f.name, f.dataType) for f in stored.schema.fields)
    cols = []
    for c in stored.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c == PART:
            cols.append(F.coalesce(F.col(f"s.{c}"), F.col(f"p.{c}")).alias(c))
        elif c in sums:
            merged = _add_nullable(F.col(f"s.{c}"), F.col(f"p.{c}"))
            cols.append(F.when(applied, F.col(f"s.{c}")).otherwise(merged).cast(types[c]).alias(c))
        elif c == LAST_BATCH:
            # A stored row the batch does not touch keeps its marks.
            own = F.create_map(F.lit(stream), F.lit(batch_id).cast("long"))
            others = F.map_filter(before, lambda name, _: name != stream)
            cols.append(F.when(applied | F.col(f"p.{c}").isNull(), before)
                        .otherwise(F.map_concat(others, own)).alias(c))
    ensure_checkpoint_dir(spark)
    out = joined.select(*cols).select(*stored.columns).checkpoint(eager=True)
    _overwrite_partitions(spark, out, target, name, PART)


def replace_rows(spark: SparkSession, rows: DataFrame, target: Target, name: str,
                 keys: tuple[str, ...], partition: F.Column) -> None:
    """Upsert ``rows`` into table ``name`` by ``keys``: new values replace stored ones.

    Only the partitions (``partition``, an expression of the keys stored as
    ``__part``) that ``rows`` touch are read and rewritten.  Applying the
    same rows twice leaves the same table.
    """
    ensure_namespace(spark, target)
    table = target.table(name)
    rows = _with_part(rows, partition)
    if not spark.catalog.tableExists(table):
        materialize_table(spark, rows, target, name, None,
                          {"quality": "streaming"}, partition_by=(PART,))
        return
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    touched = rows.select(PART).distinct()
    kept = (stored.join(touched, PART, "left_semi")
            .join(rows.select(*keys), list(keys), "left_anti"))
    ensure_checkpoint_dir(spark)
    out = kept.unionByName(rows.select(*stored.columns)).select(*stored.columns)
    _overwrite_partitions(spark, out.checkpoint(eager=True), target, name, PART)


def replace_partition(spark: SparkSession, rows: DataFrame, target: Target, name: str,
                      partition_col: str) -> None:
    """Write ``rows`` as the partitions of ``partition_col`` they hold, replacing them.

    Used for per-batch output: writing a batch's rows again (after a replay)
    replaces its partition instead of adding a second copy.
    """
    ensure_namespace(spark, target)
    table = target.table(name)
    if not spark.catalog.tableExists(table):
        materialize_table(spark, rows, target, name, None, {"quality": "streaming"},
                          partition_by=(partition_col,))
        return
    spark.catalog.refreshTable(table)
    _overwrite_partitions(spark, rows.select(*spark.table(table).columns), target, name, partition_col)


HISTORY_COLUMNS = ("ValidFrom", "ValidTo", "IsCurrent")


def merge_history(spark: SparkSession, batch: DataFrame, target: Target, name: str, key: str,
                  version: str = VERSION, buckets: int | None = None,
                  comment: str | None = None) -> DataFrame:
    """Merge versions into a validity-interval history table; returns the table.

    The table is partitioned by a hash bucket of the key.  For the buckets
    a batch touches, the stored versions and the batch's versions are
    reduced to one row per (key, version) and their intervals recomputed,
    so a late version closes the interval before it and reruns add nothing.
    """
    from cellwise.operators.versions import change_history

    ensure_namespace(spark, target)
    table = target.table(name)
    exists = spark.catalog.tableExists(table)
    if exists:
        recorded = table_properties(spark, table).get("merge_buckets")
        buckets = int(recorded) if recorded else (buckets or DEFAULT_BUCKETS)
    elif buckets is None:
        buckets = bucket_count(batch)
    incoming = with_bucket(batch.filter(F.col(key).isNotNull()), key, buckets)
    props = {"quality": "history", "merge_key": key, "version_column": version,
             "merge_buckets": str(buckets)}
    if not exists:
        materialize_table(spark, change_history(incoming, key, version), target, name, comment,
                          props, partition_by=(BUCKET,))
    else:
        spark.catalog.refreshTable(table)
        stored = spark.table(table)
        versions = (stored.join(incoming.select(BUCKET).distinct(), BUCKET, "left_semi")
                    .drop(*HISTORY_COLUMNS)
                    .unionByName(incoming.select(*[c for c in stored.columns if c not in HISTORY_COLUMNS])))
        rebuilt = change_history(versions, key, version).select(*stored.columns)
        ensure_checkpoint_dir(spark)
        _overwrite_partitions(spark, rebuilt.checkpoint(eager=True), target, name, BUCKET)
        set_table_metadata(spark, table, comment, props)
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(BUCKET)
