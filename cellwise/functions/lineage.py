"""Lineage columns appended to every landed row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.expressions import sql_timestamp

LINEAGE_COLUMNS = ("_ingestion_timestamp", "_source_system", "_source_table")


def stamp_lineage(df: DataFrame, run_ts: dt.datetime | None, source_system: str,
                  source_table: str) -> DataFrame:
    """Append ``_ingestion_timestamp``, ``_source_system`` and ``_source_table``.

    ``run_ts`` is one literal for the whole run, so every row of a refresh
    carries the same time however long the run takes.  ``None`` uses the
    query's start time (``current_timestamp``), which is also constant
    within one query.  Input columns are kept unchanged and in order.
    """
    ts = F.expr(sql_timestamp(run_ts)) if run_ts is not None else F.current_timestamp()
    return df.withColumns({
        "_ingestion_timestamp": ts,
        "_source_system": F.lit(source_system).cast("string"),
        "_source_table": F.lit(source_table).cast("string"),
    })
