"""Column expressions shared by the operators."""

from cellwise.functions.expressions import sql_date, sql_timestamp
from cellwise.functions.lineage import LINEAGE_COLUMNS, stamp_lineage

__all__ = ["LINEAGE_COLUMNS", "stamp_lineage", "sql_date", "sql_timestamp"]
