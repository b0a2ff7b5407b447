"""Date and time functions for invoice timestamps (all zone-less, timestamp_ntz)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only accepted text layout of an invoice time.
INVOICE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def parse_invoice_time(col: Column, dtype: T.DataType = T.StringType()) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to timestamp_ntz; anything else becomes null.

    The layout is checked first, so lenient forms (one-digit fields, a 'T') are rejected;
    ``try_cast`` then rejects impossible dates such as 2022-02-30.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return col.cast(T.TimestampNTZType())
    return F.when(col.rlike(INVOICE_TIME_PATTERN), col.try_cast(T.TimestampNTZType()))


def calendar_parts(df: DataFrame, ts: str = "InvoiceDate") -> DataFrame:
    """Add InvoiceYear, InvoiceMonth, InvoiceDay, InvoiceHour and the English weekday name."""
    c = F.col(ts)
    return df.withColumns({
        "InvoiceYear": F.year(c),
        "InvoiceMonth": F.month(c),
        "InvoiceDay": F.dayofmonth(c),
        "InvoiceHour": F.hour(c),
        "InvoiceWeekday": F.date_format(c, "EEEE"),
    })


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_ordinal(d: Column) -> Column:
    """year * 12 + month, so consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d)


def day_number(weekday_name: Column) -> Column:
    """1 for Monday .. 7 for Sunday, from the English weekday name."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), weekday_name).cast("int")


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole 24-hour periods from start to end (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", start, end)


def format_dates(df: DataFrame, columns: list[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Format the listed date or timestamp columns as text; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.date_format(F.col(c), fmt) for c in present})
