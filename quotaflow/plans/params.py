"""Parameters of a monthly run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Skips tried, in order, when the primary monthly feed has no file in the window.
FALLBACK_SKIPS = (3, 4, 5, 6)


def _month_index(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def _from_index(i: int) -> dt.date:
    return dt.date(i // 12, i % 12 + 1, 1)


@dataclass(frozen=True)
class RunParams:
    """Month window and options of a run.

    ``as_of`` is the reference date: window month ``i`` starts on the first day
    of its month minus ``i + skip`` months, for ``i`` in ``0..months-1``. Left
    as ``None``, ``as_of`` is the newest month in the download log and
    ``months`` spans every month back to the oldest one, so a run covers the
    whole landed history.
    """

    as_of: dt.date | None = None
    months: int | None = None
    skip: int = 0
    enable_exchange: bool = False

    def resolved(self, download_log: DataFrame, log_months: tuple | None = None) -> RunParams:
        """Fill ``as_of`` and ``months`` from the download log when unset.

        ``log_months`` may pass the log's (oldest, newest) ``YYYYMM`` months
        when they are already known.
        """
        if self.as_of is not None and self.months is not None:
            return self
        row = log_months or download_log.agg(F.min("ref_month").alias("lo"), F.max("ref_month").alias("hi")).first()
        lo = dt.datetime.strptime(row[0], "%Y%m").date()
        hi = dt.datetime.strptime(row[1], "%Y%m").date()
        as_of = self.as_of or hi
        months = self.months
        if months is None:
            months = max(_month_index(as_of) - max(self.skip, 0) - _month_index(lo) + 1, 1)
        return replace(self, as_of=as_of, months=months)

    def window_bounds(self, skip: int | None = None) -> tuple[dt.date, dt.date]:
        """First and last month of the window for ``skip`` (default: the run's skip)."""
        s = max(self.skip if skip is None else skip, 0)
        last = _month_index(self.as_of) - s
        return _from_index(last - self.months + 1), _from_index(last)
