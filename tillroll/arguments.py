"""Argument validation that jobs run before doing any work."""

from collections.abc import Iterable
from datetime import date

Dates = date | str | Iterable[date | str]


def normalize_dates(dates: Dates | None) -> list[date]:
    """Convert one or more dates or ISO strings to a sorted, deduplicated list of dates."""
    values = [dates] if isinstance(dates, date | str | None) else list(dates)
    if not all(values):
        raise ValueError("a date is required")
    return sorted({date.fromisoformat(str(day)) for day in values})


def require_directory(name: str, path: str | None) -> str:
    """Return ``path`` without trailing slashes. Raise ``ValueError`` if it is missing or blank."""
    if not path or not str(path).strip():
        raise ValueError(f"{name} is required")
    return str(path).rstrip("/")
