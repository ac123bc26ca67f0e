"""Rings of customers whose payments share postal or IP addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import strip_blanks, week_start
from basketlens.operators.components import connected_components
from basketlens.operators.fraud import is_fraud

#: Groups into which the customers of one address are dealt, so many tasks share a common address.
ADDRESS_PARTS = 64


def _postal(address: str) -> Column:
    return F.lower(F.regexp_replace(strip_blanks(address), r"\s+", " "))


def address_uses(tx: DataFrame) -> DataFrame:
    """Distinct (customer_id, address): postal addresses, and IP addresses within a week."""

    def key(kind: str, text: Column) -> Column:
        return F.when(text != "", F.struct(F.lit(kind).alias("kind"), text.alias("text"), F.lit(None).cast("date").alias("week")))

    week = week_start("transaction_date")
    ip = F.when(
        (F.col("ip_address") != "") & week.isNotNull(),
        F.struct(F.lit("ip").alias("kind"), F.col("ip_address").alias("text"), week.alias("week")),
    )
    keys = F.array(key("postal", _postal("shipping_address")), key("postal", _postal("billing_address")), ip)
    return tx.select("customer_id", F.explode(keys).alias("address")).where("address is not null").distinct()


def payment_rings(tx: DataFrame, folder: str, parts: int = ADDRESS_PARTS) -> DataFrame:
    """One row per customer of a ring: customers connected through shared addresses over any number of steps.

    ``tx`` are typed payments.  Two customers are linked if they share a postal
    address (to ship or to bill to) or an IP address in one week.  However many
    share it, an address gives each of them one link: to the first customer of
    their part, and those of its parts to the first of all.  Intermediate tables
    go below ``folder``, which must stay until the result is used.

    Returns customer_id, ring_id (its smallest customer), ring_customers,
    ring_payments (distinct transactions) and ring_frauds (those of them with a
    row marked as fraud).
    """
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts))
    first_of_part = F.min("customer_id").over(Window.partitionBy("address", part))
    address_uses(tx).select("customer_id", "address", first_of_part.alias("first")).write.parquet(f"{folder}/uses")
    uses = tx.sparkSession.read.parquet(f"{folder}/uses")
    firsts = uses.where("customer_id = first").select(
        F.col("customer_id").alias("a"), F.min("customer_id").over(Window.partitionBy("address")).alias("b")
    )
    links = uses.select(F.col("customer_id").alias("a"), F.col("first").alias("b")).union(firsts)
    members = connected_components(links, f"{folder}/components").select(
        F.col("node").alias("customer_id"), F.col("component").alias("ring_id")
    )
    per_transaction = tx.groupBy("customer_id", "transaction_id").agg(F.max(is_fraud()).alias("fraud"))
    payments = (
        per_transaction.join(members, "customer_id")
        .groupBy("ring_id", "transaction_id")
        .agg(F.max("fraud").alias("fraud"))
        .groupBy("ring_id")
        .agg(F.count("transaction_id").alias("ring_payments"), F.count_if("fraud").alias("ring_frauds"))
    )
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_customers"))
    return (
        members.join(sizes.join(payments, "ring_id"), "ring_id")
        .select("customer_id", "ring_id", "ring_customers", "ring_payments", "ring_frauds")
    )
