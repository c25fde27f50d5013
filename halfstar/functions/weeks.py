"""Derive weeks and dates from epoch seconds, using integer arithmetic to avoid time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
SECONDS_PER_HALF_WEEK = SECONDS_PER_WEEK // 2
FIRST_SUNDAY_TS = 3 * SECONDS_PER_DAY


def review_week(ts: Column | str) -> Column:
    """Round ``ts`` to the nearest Sunday 00:00 UTC, in epoch seconds; Wednesday noon rounds up.

    Returns null if the rounded timestamp would overflow 64 bits.
    """
    week = F.lit(SECONDS_PER_WEEK)
    since_wednesday_noon = F.pmod(
        F.pmod(ts, week) + (SECONDS_PER_HALF_WEEK - FIRST_SUNDAY_TS), week
    )
    return F.try_add(ts, SECONDS_PER_HALF_WEEK - since_wednesday_noon)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``, or null if it is outside the supported date range."""
    midnight = F.try_subtract(ts, F.pmod(ts, F.lit(SECONDS_PER_DAY)))
    return F.date_from_unix_date((midnight / SECONDS_PER_DAY).try_cast("int"))
