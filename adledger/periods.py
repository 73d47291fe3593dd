"""Date ranges and processing windows for jobs. All dates and times are timezone-naive UTC."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)

# An hourly run rebuilds the current hour and the one before it.
REFRESH_WINDOW_HOURS = 2
# Feeds and reconciliations reprocess the run date and this many days before it.
LOOKBACK_DAYS = 3
# Raw events are retained for this many days, including the run date.
RETENTION_DAYS = 60


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time())


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + offset * DAY for offset in range((end - start).days + 1)]


def get_lookback_dates(run_date: date, days: int = LOOKBACK_DAYS) -> list[date]:
    """Return the run date and the preceding `days` dates, which late-arriving reports may still restate."""
    return date_range(run_date - days * DAY, run_date)


def expand_dates(
    dates: Iterable[date], before: int, after: int | None = None
) -> list[date]:
    """Expand `dates` to include the `before` days before and `after` days after each. `after` defaults to `before`."""
    offsets = range(-before, (before if after is None else after) + 1)
    ordinals = {day.toordinal() + offset for day in dates for offset in offsets}
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def first_retained_date(run_date: date, days: int = RETENTION_DAYS) -> date:
    """Return the earliest date in a retention period of `days` days ending on the run date."""
    if days < 1:
        raise ValueError("retention must cover at least the run date")
    return run_date - (days - 1) * DAY


@dataclass(frozen=True)
class HourWindow:
    """A window of whole hours from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def ending_with(
        cls,
        run_date: date,
        hour: int,
        hours: int = REFRESH_WINDOW_HOURS,
        cross_midnight: bool = False,
    ) -> HourWindow:
        """Return the last `hours` hours up to and including `hour`, clamped to midnight unless `cross_midnight`."""
        if not 0 <= hour <= 23:
            raise ValueError(f"hour must be from 0 to 23, not {hour}")
        if hours < 1:
            raise ValueError("a window must hold at least one hour")
        end = start_of_day(run_date) + (hour + 1) * HOUR
        start = end - hours * HOUR
        return cls(start if cross_midnight else max(start, start_of_day(run_date)), end)

    @property
    def dates(self) -> list[date]:
        return date_range(self.start.date(), (self.end - HOUR).date())

    @property
    def hours(self) -> list[datetime]:
        return [
            self.start + offset * HOUR
            for offset in range((self.end - self.start) // HOUR)
        ]
