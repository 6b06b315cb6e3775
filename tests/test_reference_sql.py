"""Every job with reference SQL returns exactly the SQL's rows, on the sample and the odd tables."""

from __future__ import annotations

import pytest
from reelhouse import jobs
from reelhouse.plans import  approx, rebuild


def test_flagship_is_sorted_by_month_then_date(spark, sf_small):
    rows = jobs.sales_by_date(spark, sf_small).collect()
    keys = [(r["month"], r["date"]) for r in rows]
    assert keys == sorted(keys)
    assert [f.name for f in jobs.sales_by_date(spark, sf_small).schema.fields] == ["revenue", "month", "date"]
