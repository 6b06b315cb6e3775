"""Collapsing change extracts to the current version of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RENTAL_COLUMNS = (
    "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update",
)


def current_rentals(rental: DataFrame) -> DataFrame:
    """Per rental_id, the captured version with the latest last_update.

    Versions with the same rental_id and last_update are identical copies, so
    which one survives a tie does not matter. The rank filter is planned as a
    window group limit, so each map task keeps only its newest version per
    rental before the shuffle on rental_id.
    """
    newest_first = Window.partitionBy("rental_id").orderBy(F.col("last_update").desc())
    return (
        rental.withColumn("_version_rank", F.row_number().over(newest_first))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_payments(payment: DataFrame) -> DataFrame:
    """One row per payment_id; repeated payment rows are exact copies."""
    return payment.dropDuplicates(["payment_id"])
