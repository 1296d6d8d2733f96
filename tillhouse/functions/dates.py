"""Date conversion and calendar helpers."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lit,
    month,
    unix_date,
    weekday,
    year,
)

DateLike = date | datetime | str

# Sentinel epoch day for open-ended periods, later than any real date.
OPEN_END_DAY = 2**31 - 1


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ISO 8601 string to a date."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.date() if isinstance(parsed, datetime) else parsed


def months_in_range(start_date: DateLike, end_date: DateLike) -> list[tuple[int, int]]:
    """Return ``(year, month)`` for every month from ``start_date`` to ``end_date``, inclusive."""
    start, end = (
        day.year * 12 + day.month - 1
        for day in (as_date(start_date), as_date(end_date))
    )
    return [
        (month_index // 12, month_index % 12 + 1)
        for month_index in range(start, end + 1)
    ]


def arrival_date() -> Column:
    """Return the date of ``received_at``, which identifies a row's daily batch."""
    return col("received_at").cast("date")


def year_and_month(date_col: str) -> dict[str, Column]:
    """Return ``year`` and ``month`` expressions for a date column, for use with ``withColumns``."""
    return {"year": year(date_col), "month": month(date_col)}


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before ``date_col``."""
    return date_sub(date_col, weekday(date_col))


def epoch_day(date_col: str) -> Column:
    """Return days since 1970-01-01. A null date marks an open-ended period and maps to ``OPEN_END_DAY``."""
    return coalesce(unix_date(date_col), lit(OPEN_END_DAY))
