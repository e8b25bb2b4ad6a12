"""Run parameters shared by every job.

``as_of`` is the business date the marts are computed for (the reference
date of "overdue", "last 30 days", ages and tenures) and ``run_ts`` is the
refresh time written into lineage and ``LastUpdated`` columns.  Both are
resolved once per run and passed down explicitly, so a rerun with the same
parameters rewrites identical tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The data's natural reference date: activity in the operator tables runs to
# the end of June 2024, so reports default to the first day after it.
REFERENCE_DATE = dt.date(2024, 7, 1)

# Label written to ``_source_system`` for rows copied from the operator's SQL
# warehouse.
DEFAULT_SOURCE_SYSTEM = "sql_warehouse"


def midnight(day: dt.date) -> dt.datetime:
    """Start of ``day`` as a naive timestamp, read in the session time zone."""
    return dt.datetime(day.year, day.month, day.day)


@dataclass(frozen=True)
class RunParams:
    """Parameters of one refresh.

    ``run_ts`` defaults to midnight of ``as_of`` so that a rerun for the same
    business date is reproducible; pass the wall clock for an operational run.
    """

    as_of: dt.date = REFERENCE_DATE
    run_ts: dt.datetime | None = None
    source_system: str = DEFAULT_SOURCE_SYSTEM
    extra: dict = field(default_factory=dict)

    @property
    def refresh_ts(self) -> dt.datetime:
        return self.run_ts if self.run_ts is not None else midnight(self.as_of)

    @staticmethod
    def today(source_system: str = DEFAULT_SOURCE_SYSTEM) -> "RunParams":
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return RunParams(as_of=now.date(), run_ts=now, source_system=source_system)
