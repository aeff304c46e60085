"""Time ranges that select a run's input files, derived from the run time, never the wall clock."""

from datetime import UTC, datetime, timedelta

FIRST_YEAR = 1999
LOOKBACK = timedelta(hours=24)

# Run time used by the named queries unless the caller overrides it.
DEFAULT_RUN_TIME = datetime(2024, 1, 15, 0, 1, tzinfo=UTC)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def get_change_cutoff(run_time: datetime) -> datetime:
    """Return the exclusive lower bound on file modification time for a daily run."""
    return to_utc(run_time) - LOOKBACK


def get_open_year(run_time: datetime) -> int:
    """Return the year whose files are still receiving data and are loaded by daily runs."""
    return to_utc(run_time).year


def get_closed_years(run_time: datetime) -> range:
    """Return the years before the open year, which are loaded by backfills."""
    return range(FIRST_YEAR, get_open_year(run_time))
