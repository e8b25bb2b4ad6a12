"""Literal helpers for expressions written as Spark SQL text.

Numeric expressions in the marts are written as SQL text wherever decimal
typing matters: a literal such as ``100.0`` is a decimal in SQL but a double
in Python, and the marts' rounding (half up on exact decimals) depends on it.
Parameters enter that text through these literals.
"""

from __future__ import annotations

import datetime as dt


def sql_date(day: dt.date) -> str:
    """A date literal for SQL text."""
    return f"DATE'{day.isoformat()}'"


def sql_timestamp(ts: dt.datetime) -> str:
    """A timestamp literal for SQL text (read in the session time zone)."""
    return f"TIMESTAMP'{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
