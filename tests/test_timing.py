"""Day arithmetic behind late fees, checked against plain Python datetime arithmetic."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.functions import timing

MOMENTS = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31))


def _days(delta: dt.timedelta) -> int:
    """Whole days of a signed difference, truncated toward zero."""
    micros = delta // dt.timedelta(microseconds=1)
    return int(micros / 86_400_000_000) if micros >= 0 else -int(-micros / 86_400_000_000)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(MOMENTS, MOMENTS), min_size=50, max_size=200))
def test_whole_days_and_days_late_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(timing.whole_days(F.col("a"), F.col("b")).alias("d"),
                     timing.days_late(F.col("a"), F.col("b")).alias("late"),
                     timing.hours_between(F.col("a"), F.col("b")).alias("h")).collect()
    for (a, b), r in zip(pairs, rows):
        assert r["d"] == _days(b - a)
        due = a + dt.timedelta(days=3)
        assert r["late"] == (_days(b - due) if b > due else 0)
        assert abs(r["h"] - (b - a).total_seconds() / 3600) < 1e-6


def test_differences_ignore_the_session_time_zone(spark):
    # New York clocks skipped the hour from 02:00 on this day.
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(timing.hours_between(F.col("a"), F.col("b"))).first()[0] == 1.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
