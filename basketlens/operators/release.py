"""Payments without anything that tells customers apart, for sharing outside the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.banding import band
from basketlens.operators.fraud import AMOUNT_BANDS, age_band


def anonymous_payments(tx: DataFrame, k: int = 10) -> DataFrame:
    """Payments whose traits (age band, location, device) at least ``k`` customers share.

    ``tx`` are distinct typed payments.  A combination of fewer customers first
    loses its location; if those left then still are fewer, their rows are
    withheld.  NULL is a value like others.  Customers are counted on distinct
    (traits, customer) rows, so the payments are joined only once, with one row
    per combination.
    """
    traits = F.struct(age_band(F.col("customer_age")).alias("age_range"), "customer_location", "device_used")
    rows = tx.withColumn("traits", traits)
    people = rows.select("traits", "customer_id").distinct()
    location = F.when(F.count("customer_id") >= k, F.col("traits.customer_location"))
    released = F.struct("traits.age_range", location.alias("customer_location"), "traits.device_used")
    combinations = people.groupBy("traits").agg(released.alias("released"))
    common = (
        people.join(combinations, "traits")
        .groupBy("released")
        .agg(F.count_distinct("customer_id").alias("customers"))
        .where(F.col("customers") >= k)
    )
    return rows.join(combinations.join(common, "released", "left_semi"), "traits").select(
        "released.*",
        "payment_method",
        "product_category",
        band(F.col("transaction_amount"), AMOUNT_BANDS, "1000up").alias("amount_range"),
        "is_fraudulent",
    )
