"""Helpers shared by the text operators: table reads, stored intermediates, Arrow batches."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.plans.scratch import scratch_folder, stored


MAX_FILTER_BITS = 1 << 28
BATCH_BYTES = 8 << 20      # sent to a Python worker at a time


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(quoted(id_col).cast("string"), F.lit("")).cast("binary")) % folds


@lru_cache(maxsize=None)
def _send_library(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="library-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as sink:
        for file in sorted(package.rglob("*.py")):
            sink.write(file, file.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(str(archive))


def map_batches(df: DataFrame, function: Callable, schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` that also works where this library is installed only on the driver.

    Batches are bounded by bytes, for the session's later Python stages too, as
    ten thousand long texts would fill a task's memory.
    """
    _send_library(df.sparkSession.sparkContext.applicationId)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, keys: Sequence[str], function: Callable, schema: T.StructType | str) -> DataFrame:
    """``applyInArrow`` per group of ``keys``, likewise."""
    _send_library(df.sparkSession.sparkContext.applicationId)
    return df.groupBy(*keys).applyInArrow(function, schema)


def annotate(df: DataFrame, inputs: Sequence[str], outputs: T.StructType,
             start: Callable[[], Callable[..., list]], keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns computed from Arrow batches in Python workers.

    ``start`` runs once per partition and returns the function that maps the
    batch's ``inputs`` (Arrow arrays) to one list or array per output field.
    ``keep`` names the input columns to carry along (default: all). An input
    column that has the name of an output column is replaced by it.
    """
    new = set(outputs.names)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    carried = kept + [c for c in dict.fromkeys(inputs) if c not in kept]
    narrow = df.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(carried)])
    fields = ([T.StructField(f"c{i}", narrow.schema[i].dataType) for i in range(len(kept))]
              + [T.StructField(f"o{i}", f.dataType) for i, f in enumerate(outputs)])
    positions = [carried.index(c) for c in inputs]
    n_kept = len(kept)
    names = [f.name for f in fields]

    def run(batches):
        compute = start()
        types = None
        for batch in batches:
            if types is None:
                types = to_arrow_types(outputs)
            made = compute(*[batch.column(p) for p in positions])
            arrays = [a if isinstance(a, pa.Array) and a.type == t else pa.array(a, t)
                      for a, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(n_kept)] + arrays, names=names)

    out = map_batches(narrow, run, T.StructType(fields))
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)],
                      *[F.col(f"o{i}").alias(c) for i, c in enumerate(outputs.names)])


def to_arrow_types(schema: T.StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(f.dataType) for f in schema]


def id_marks(ids: DataFrame) -> Broadcast:
    """A broadcast table of bits in which the hash of every id in ``ids`` (one column) is marked.

    It has 16 bits per id and at most ``MAX_FILTER_BITS``; beyond that more
    other ids look marked, none is missed.
    """
    size = min(max(1 << (16 * ids.count()).bit_length(), 1 << 12), MAX_FILTER_BITS)
    words = (ids.select(F.xxhash64(quoted(ids.columns[0])).bitwiseAND(size - 1).alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("place"))
             .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow())
    marks = np.zeros(size >> 6, dtype=np.int64)
    marks[words.column("place").to_numpy()] = words.column("bits").to_numpy()
    return ids.sparkSession.sparkContext.broadcast(marks.view(np.uint8))


def marked(marks: np.ndarray, hashes: pa.Array) -> np.ndarray:
    """Which ids, given by their ``xxhash64``, are marked."""
    slots = hashes.to_numpy(zero_copy_only=False) & (8 * len(marks) - 1)
    return (marks[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def keep_rows(docs: DataFrame, judge: Callable[[DataFrame, Callable[[str], str]], DataFrame],
              condition: str | Column) -> DataFrame:
    """The rows of ``docs``, unchanged, for which ``judge``'s new columns meet ``condition``.

    ``judge`` gets the rows under neutral column names, and a function that
    tells them, so its own columns never hide one of the input's.
    """
    columns = docs.columns
    neutral = {c: f"input{i}" for i, c in enumerate(columns)}
    judged = judge(docs.select(*[quoted(c).alias(n) for c, n in neutral.items()]), neutral.__getitem__)
    return judged.filter(condition).select(*[F.col(n).alias(c) for c, n in neutral.items()])
