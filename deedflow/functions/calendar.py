"""Release calendar: determine which releases are due on a given date and which months are still provisional."""

from datetime import date, timedelta
from typing import NamedTuple

# Publication rules: years of history retained, days a weekly release is held back, and the expected maximum delay
# before a sale is published.
YEARS_OF_HISTORY = 35
WEEKLY_HOLDBACK_DAYS = 14
REPORTING_DELAY_DAYS = 90

DAYS_PER_YEAR = 365.25


class Release(NamedTuple):
    """A release's file name (without extension) and kind (``yearly`` or ``weekly``)."""

    name: str
    kind: str


def get_due_releases(run_date: date) -> list[Release]:
    """Return the yearly releases for past years and this year's Monday releases older than the holdback period."""
    year_start = date(run_date.year, 1, 1)
    days = (
        year_start + timedelta(offset)
        for offset in range((run_date - year_start).days - WEEKLY_HOLDBACK_DAYS)
    )
    yearly_releases = [
        Release(str(run_date.year - years_ago), "yearly")
        for years_ago in range(YEARS_OF_HISTORY, 0, -1)
    ]
    return yearly_releases + [
        Release(f"{day:%Y%m%d}", "weekly") for day in days if day.weekday() == 0
    ]


def get_provisional_cutoff(run_date: date) -> date:
    """Return the date after which contract data may be incomplete: last week's Monday minus the reporting delay."""
    last_monday = run_date - timedelta(days=run_date.weekday(), weeks=1)
    return last_monday - timedelta(REPORTING_DELAY_DAYS)
