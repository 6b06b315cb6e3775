"""Sales reports over the warehouse, dated by return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans import warehouse as W
from reelhouse.sources.tables import Sources

MONEY_SUM = "decimal(15,2)"


def sales_by_date(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Revenue per return date labelled with its month, ordered by month then date.

    Different years interleave within a month, exactly as the original report sorts.
    """
    return (
        fact.select("time_id", "amount")
        .join(time.select("time_id", "month", "date"), "time_id")
        .groupBy("month", "date")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
        .select("revenue", F.col("month").cast("int").alias("month"), "date")
        .orderBy("month", "date")
    )


def sales_by_month(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Revenue per calendar year and month, the total the report's title promises."""
    return (
        fact.select("time_id", "amount")
        .join(time.select("time_id", "year", "month"), "time_id")
        .groupBy("year", "month")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "revenue")
        .orderBy("year", "month")
    )


def sales_by_date_from_sources(src: Sources) -> DataFrame:
    """The flagship report over a warehouse loaded from empty.

    Time rows are the facts' own rentals, so the return date is carried through
    the fact join instead of joining the time dimension back.
    """
    return (
        W.dated_snowflake_fact(src)
        .groupBy(F.month("date").alias("month"), "date")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
        .select("revenue", F.col("month").cast("int").alias("month"), "date")
        .orderBy("month", "date")
    )


def sales_by_month_from_sources(src: Sources) -> DataFrame:
    return (
        W.dated_snowflake_fact(src)
        .groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"))
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"))
        .orderBy("year", "month")
    )


def layout_revenue_gap(src: Sources) -> DataFrame:
    """Daily revenue of both layouts side by side and what the star layout leaves out."""
    snow = W.dated_snowflake_fact(src).groupBy("date").agg(F.sum("amount").alias("snowflake_revenue"))
    star = W.dated_star_fact(src).groupBy("date").agg(F.sum("amount").alias("star_revenue"))
    both = snow.join(star, "date", "left")
    s = F.col("snowflake_revenue").cast(MONEY_SUM)
    t = F.coalesce(F.col("star_revenue"), F.lit(0)).cast(MONEY_SUM)
    return both.select("date", s.alias("snowflake_revenue"), t.alias("star_revenue"),
                       (s - t).cast("decimal(16,2)").alias("gap"))


# Reference SQL (DuckDB dialect) over the raw tables, for tests of the reports.

SALES_BY_DATE_SQL = f"""
WITH {W.CURRENT_RENTAL_SQL}, {W.QUALIFYING_PAYMENT_SQL}
SELECT CAST(sum(amount) AS DECIMAL(15,2)) AS revenue, CAST(month(d) AS INT) AS month, d AS date
FROM (SELECT amount, CAST(return_date AS DATE) AS d FROM qualifying_payment)
GROUP BY d ORDER BY month, date
"""

SALES_BY_MONTH_SQL = f"""
WITH {W.CURRENT_RENTAL_SQL}, {W.QUALIFYING_PAYMENT_SQL}
SELECT CAST(year(return_date) AS INT) AS year, CAST(month(return_date) AS INT) AS month,
       CAST(sum(amount) AS DECIMAL(15,2)) AS revenue
FROM qualifying_payment GROUP BY 1, 2 ORDER BY 1, 2
"""

LAYOUT_REVENUE_GAP_SQL = f"""
WITH {W.CURRENT_RENTAL_SQL}, {W.QUALIFYING_PAYMENT_SQL}, {W.STAR_PAYMENT_SQL},
snow AS (SELECT CAST(return_date AS DATE) AS date, sum(amount) AS r FROM qualifying_payment GROUP BY 1),
star AS (SELECT CAST(return_date AS DATE) AS date, sum(amount) AS r FROM star_payment GROUP BY 1)
SELECT snow.date, CAST(snow.r AS DECIMAL(15,2)) AS snowflake_revenue,
       CAST(coalesce(star.r, 0) AS DECIMAL(15,2)) AS star_revenue,
       CAST(snow.r - coalesce(star.r, 0) AS DECIMAL(16,2)) AS gap
FROM snow LEFT JOIN star ON snow.date = star.date
"""
