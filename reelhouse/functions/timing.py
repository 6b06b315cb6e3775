"""Date and fee arithmetic shared by the rental jobs.

All of it is built-in column expressions, so it stays inside generated code.
Timestamps are wall-clock values without time zone; differences are exact
microsecond differences, never calendar-day boundary counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRACE_DAYS = 3
MICROS_PER_HOUR = 3_600_000_000.0


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from start to end, truncated toward zero (negative when end < start)."""
    return F.date_part(F.lit("DAY"), end - start).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Exact hours from start to end as a double."""
    gap = end - start  # timestamps without a zone: no clock change can shorten or stretch it
    part = lambda unit: F.date_part(F.lit(unit), gap).cast("long")
    seconds = (part("DAY") * 24 + part("HOUR")) * 3600 + part("MINUTE") * 60
    micros = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), gap) * 1_000_000).cast("long")
    return micros / F.lit(MICROS_PER_HOUR)


def days_late(rented_at: Column, returned_at: Column, grace_days: int = GRACE_DAYS) -> Column:
    """Whole days beyond the grace period, 0 when back in time."""
    due = rented_at + F.make_dt_interval(F.lit(grace_days))
    return F.when(returned_at > due, whole_days(due, returned_at)).otherwise(F.lit(0)).cast("int")


def fee(days: Column, rate: Column, precision: int = 10) -> Column:
    """days x rate as an exact decimal with two places; NULL when the rate is unknown."""
    return (days.cast("decimal(10,0)") * rate).cast(f"decimal({precision},2)")


MAX_MONEY = "999.99"


def fits_money(amount: Column) -> Column:
    """True when the amount fits the money type decimal(5,2)."""
    return F.abs(amount) <= F.lit(MAX_MONEY).cast("decimal(5,2)")
