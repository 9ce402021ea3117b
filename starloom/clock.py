"""Run timestamps. Jobs take the run time as an argument instead of reading the clock, so runs are reproducible."""

from __future__ import annotations

from datetime import datetime, timezone

# Default for library calls that omit the run time. The CLI and continuous ingestion pass the current time.
DEFAULT_RUN_TIME = datetime(2025, 4, 1, 2)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
