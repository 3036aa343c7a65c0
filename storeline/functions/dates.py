"""Calendar helpers: local dates, window bounds and the reporting presets.

All timestamps are UTC instants. A calendar window is an inclusive pair of
local dates in one time zone. Filters are written so that a literal UTC range
reaches the parquet scan, and the exact local-date test runs on top of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def local_date(ts: Column | str, zone: Column | str = "UTC") -> Column:
    """The calendar date of instant ``ts`` on a wall clock in ``zone``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.to_date(F.from_utc_timestamp(ts, zone_col))


def in_local_window(ts: Column | str, from_date, to_date, zone: Column | str = "UTC") -> Column:
    """``ts`` falls, as a local date in ``zone``, inside ``[from_date, to_date]``.

    The predicate is a literal UTC range widened by a day on each side (no
    zone is more than 14 hours from UTC), which the parquet reader can use to
    skip row groups, AND-ed with the exact local-date test.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = as_date(from_date), as_date(to_date)
    coarse_lo = dt.datetime.combine(lo - dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    coarse_hi = dt.datetime.combine(hi + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
    day = local_date(ts, zone)
    return ((ts >= F.lit(coarse_lo)) & (ts < F.lit(coarse_hi))
            & (day >= F.lit(lo)) & (day <= F.lit(hi)))


# The reporting presets of the dashboard's date filter, in menu order.
PRESETS = (
    "Today", "Yesterday", "Last 7 days", "Last 30 days",
    "Last 60 days", "Last 90 days", "Last 365 days",
    "Last week", "Last month", "Last quarter",
    "Week to date", "Last year", "Month to date",
    "Quarter to date", "Year to date", "Custom Dates",
)

# Length in days of the rolling "Last N days" presets.
ROLLING_DAYS = {"Last 7 days": 7, "Last 30 days": 30, "Last 60 days": 60,
                "Last 90 days": 90, "Last 365 days": 365}


def preset_bounds(d: Column) -> dict[str, tuple[Column, Column]]:
    """Start and end date of every preset for the report date column ``d``.

    Weeks start on Monday. "Custom Dates" defaults to the week before ``d``.
    """
    week = F.trunc(d, "week")
    month = F.trunc(d, "month")
    quarter = F.trunc(d, "quarter")
    year = F.trunc(d, "year")
    bounds = {
        "Today": (d, d),
        "Yesterday": (F.date_sub(d, 1), F.date_sub(d, 1)),
        "Last week": (F.date_sub(week, 7), F.date_sub(week, 1)),
        "Last month": (F.add_months(month, -1), F.date_sub(month, 1)),
        "Last quarter": (F.add_months(quarter, -3), F.date_sub(quarter, 1)),
        "Last year": (F.add_months(year, -12), F.date_sub(year, 1)),
        "Week to date": (week, d),
        "Month to date": (month, d),
        "Quarter to date": (quarter, d),
        "Year to date": (year, d),
        "Custom Dates": (F.date_sub(d, 7), d),
    }
    for name, n in ROLLING_DAYS.items():
        bounds[name] = (F.date_sub(d, n - 1), d)
    return bounds


def preset_windows(d: Column) -> Column:
    """An array of ``struct(preset, start_date, end_date, days)``, one per preset."""
    bounds = preset_bounds(d)
    return F.array(*[
        F.struct(F.lit(name).alias("preset"), bounds[name][0].alias("start_date"),
                 bounds[name][1].alias("end_date"),
                 (F.datediff(bounds[name][1], bounds[name][0]) + 1).alias("days"))
        for name in PRESETS
    ])
