"""Date and time expressions. Record dates are timezone-naive, and results don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homemarket.functions.logic import Expression, as_column

# Month label for records with a null date. Dashboards show these records as a separate month.
UNDATED = "NaT"


def month_key(moment: Expression) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(as_column(moment)), "month")


def month_label(moment: Expression, null_label: str | None = UNDATED) -> Column:
    """Format the month as ``YYYY-MM``, or return ``null_label`` if the date is null."""
    return F.coalesce(
        F.date_format(F.to_date(as_column(moment)), "yyyy-MM"), F.lit(null_label)
    )


def months_from(start_month: str, end_month: str) -> Column:
    """Return an array of month start dates from ``start_month`` to ``end_month`` inclusive (both ``YYYY-MM``)."""
    return F.sequence(
        F.to_date(F.lit(f"{start_month}-01")),
        F.to_date(F.lit(f"{end_month}-01")),
        F.expr("INTERVAL 1 MONTH"),
    )


def days_between(start: Expression, end: Expression) -> Column:
    """Return the elapsed time in days, floored: 23:00 to 01:00 gives 0, and minus one hour gives -1."""
    elapsed = as_column(end) - as_column(start)
    whole_days = F.date_part(F.lit("DAY"), elapsed)
    return whole_days - (elapsed < F.make_dt_interval(whole_days)).cast("long")


def as_instant(moment: Expression) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as UTC and convert it to ``TIMESTAMP``, which watermarks require."""
    since_epoch = as_column(moment) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
