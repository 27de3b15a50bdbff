"""UTC calendar arithmetic on timestamps.

The expressions work on epoch microseconds, so a day, month or hour is the UTC
one whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400
# months_between counts a day difference in 31-day months.
SECONDS_PER_31_DAYS = 2_678_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def utc_week_start(ts) -> Column:
    """The Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_seconds_of_day(ts) -> Column:
    """Whole seconds elapsed since UTC midnight."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / 1_000_000)


def age_years(ts, dob) -> Column:
    """Age in years at ``ts`` of someone born on ``dob``, rounded half up, as a double.

    Months between the two are counted calendar-wise: 12 per year of
    difference plus the month difference, plus a fraction of a 31-day month
    for the remaining days and seconds unless both days of month are equal or
    both dates are month ends. Negative ages are kept.
    """
    t = utc_date(ts)
    d = _col(dob)
    whole = (F.year(t) - F.year(d)) * 12 + (F.month(t) - F.month(d))
    aligned = (F.dayofmonth(t) == F.dayofmonth(d)) | ((t == F.last_day(t)) & (d == F.last_day(d)))
    fraction = ((F.dayofmonth(t) - F.dayofmonth(d)) * SECONDS_PER_DAY + utc_seconds_of_day(ts)) \
        / F.lit(float(SECONDS_PER_31_DAYS))
    months = whole.cast("double") + F.when(aligned, F.lit(0.0)).otherwise(fraction)
    return F.round(months / 12.0, 0)
