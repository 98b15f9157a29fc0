"""Report parameters: the rolling billing window and the fixed lists the reports use."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Days the nightly refresh looks back from its run date: the window holds 401 dates.
WINDOW_DAYS_BACK = 400

# Report date of the bundled extract (the day before its last nightly batch);
# nightly jobs pass their own run date instead.
DEFAULT_AS_OF = dt.date(2026, 6, 30)

# Wall-clock reference for freshness wording of the bundled extract.
DEFAULT_NOW = dt.datetime(2026, 7, 1, 6, 0, 0)

# Names of the parameter lists kept in report_lists.
BILLING_CUSTOMERS = "billing_customers"
BILLING_GU_CUSTOMERS = "billing_gu_customers"
EXCLUDED_LOCATIONS = "excluded_locations"
EXCLUDED_ITEMS = "excluded_items"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportWindow:
    """Inclusive range of report days; with ``billing_days``, billing counts only these of them."""

    date_from: dt.date
    date_to: dt.date
    billing_days: tuple[dt.date, ...] | None = None

    def __post_init__(self):
        object.__setattr__(self, "date_from", as_date(self.date_from))
        object.__setattr__(self, "date_to", as_date(self.date_to))
        if self.date_from > self.date_to:
            raise ValueError(f"empty report window {self.date_from}..{self.date_to}")
        if self.billing_days is not None:
            inside = {d for d in self.billing_days if self.date_from <= d <= self.date_to}
            object.__setattr__(self, "billing_days", tuple(sorted(inside)))

    @property
    def days(self) -> int:
        return (self.date_to - self.date_from).days + 1


def rolling_window(as_of=None, days_back: int = WINDOW_DAYS_BACK) -> ReportWindow:
    """Window ``[as_of - days_back, as_of]``; ``as_of`` defaults to today."""
    end = as_date(as_of) if as_of is not None else dt.date.today()
    return ReportWindow(end - dt.timedelta(days=days_back), end)


DEFAULT_WINDOW = rolling_window(DEFAULT_AS_OF)

# Days a dashboard page shows before the user picks a range: the last 30 days and today.
PAGE_DAYS_BACK = 30


def default_page_range(as_of=None) -> ReportWindow:
    """The range a report page filters on by default: ``[as_of - 30 days, as_of]``."""
    return rolling_window(as_of, PAGE_DAYS_BACK)
