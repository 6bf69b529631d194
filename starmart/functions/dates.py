"""Calendar functions: parsing export dates and calendar attributes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order dates in the export are written month-day-two-digit-year.  Spark reads
# a two-digit year into 2000-2099.
EXPORT_DATE_FORMAT = "MM-dd-yy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: str | Column, fmt: str = EXPORT_DATE_FORMAT, lenient: bool = False) -> Column:
    """Text to date by ``fmt``.  NULL stays NULL.

    Strict parsing raises on bad text; ``lenient`` returns NULL instead.
    """
    c = _col(col)
    return F.try_to_date(c, fmt) if lenient else F.to_date(c, fmt)


def is_valid_date(col: str | Column, fmt: str = EXPORT_DATE_FORMAT) -> Column:
    """True where non-NULL text parses as a date of ``fmt``."""
    return F.try_to_date(_col(col), fmt).isNotNull()


def date_parts(col: str | Column) -> dict[str, Column]:
    """Year, quarter, month and day of month, as bigint."""
    c = _col(col)
    return {
        "year": F.year(c).cast("bigint"),
        "quarter": F.quarter(c).cast("bigint"),
        "month": F.month(c).cast("bigint"),
        "day": F.dayofmonth(c).cast("bigint"),
    }


def iso_week(col: str | Column) -> Column:
    """ISO-8601 week number (weeks start Monday; week 1 holds the first
    Thursday).  2024-12-30 is week 1 and 2023-01-01 week 52."""
    return F.weekofyear(_col(col)).cast("bigint")


def day_of_week(col: str | Column) -> Column:
    """0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(_col(col)) - 1).cast("bigint")


def day_name(col: str | Column) -> Column:
    """Full English day name, e.g. ``'Monday'``."""
    return F.date_format(_col(col), "EEEE")


def month_name(col: str | Column) -> Column:
    """Full English month name, e.g. ``'April'``."""
    return F.date_format(_col(col), "MMMM")


def is_weekday(col: str | Column) -> Column:
    """False on Saturday and Sunday, otherwise true -- also for a NULL date."""
    return F.when(F.dayofweek(_col(col)).isin(1, 7), F.lit(False)).otherwise(F.lit(True))


def is_weekend(col: str | Column) -> Column:
    """True on Saturday and Sunday, false on other days, NULL for NULL."""
    return F.dayofweek(_col(col)).isin(1, 7)


def quarter_label(col: str | Column) -> Column:
    """``'Q1'`` .. ``'Q4'`` by month; a NULL date falls to ``'Q4'``."""
    return F.coalesce(F.concat(F.lit("Q"), F.quarter(_col(col)).cast("string")), F.lit("Q4"))


def month_text(col: str | Column) -> Column:
    """``'YYYY-MM'`` of a date; NULL stays NULL."""
    return F.date_format(_col(col), "yyyy-MM")


def week_start(col: str | Column) -> Column:
    """The Monday on or before the date."""
    c = _col(col)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def instant(value: datetime | str) -> Column:
    """A timestamp literal for an instant; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(value: datetime | str) -> float:
    """Epoch seconds of an instant; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.timestamp()
