"""Date expressions of the daily jobs."""

from __future__ import annotations

import datetime as dt


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def snapshot_date(run_date, lag_days: int = 1) -> dt.date:
    """The day a run describes: ``run_date`` minus ``lag_days``."""
    return as_date(run_date) - dt.timedelta(days=lag_days)
