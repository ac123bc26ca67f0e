"""Fraud-profile reports over typed payments.

Input is the frame of ``type_payments`` (lower-case names): amount as double,
quantity, age, flag, account age and hour as ints (integer part of the
text), date as timestamp_ntz.  Fraud means the flag equals 1; a NULL or other
flag is not fraud.  The reports describe an existing label; nothing here
trains or scores (see ``basketlens.operators.models`` for that).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.banding import band, band_order, first_match
from basketlens.functions.parsing import round_half_up, wall_clock_micros

# Customer age bands, inclusive.
AGE_BANDS = ((0, 18, "0-18"), (19, 35, "19-35"), (36, 51, "36-51"), (52, 100, "52-100"))
# Account age buckets by inclusive upper bound; anything else (NULL too) is '301+'.
ACCOUNT_AGE_BUCKETS = ((100, "0-100"), (300, "101-300"))
# Amount bands by inclusive upper bound; anything else (NULL too) is '1000up'.
AMOUNT_BANDS = ((100, "0-100"), (500, "101-500"), (1000, "501-1000"))
AMOUNT_BAND_LABELS = ("0-100", "101-500", "501-1000", "1000up")


def is_fraud(flag: str = "is_fraudulent") -> Column:
    return F.coalesce(F.col(flag) == 1, F.lit(False))


def age_band(age: Column, unknown: str | None = None) -> Column:
    return first_match([(age.between(lo, hi), label) for lo, hi, label in AGE_BANDS], unknown)


def time_slot(hour: Column) -> Column:
    """'23-5' for 23..5 o'clock, '6-10', '11-17', else (NULL too) '18-22'."""
    return first_match(
        [
            ((hour >= 23) | (hour <= 5), "23-5"),
            (hour.between(6, 10), "6-10"),
            (hour.between(11, 17), "11-17"),
        ],
        "18-22",
    )


def transactions_by_age_range(tx: DataFrame) -> DataFrame:
    """Transactions per customer age band and their share of all transactions.

    Ages outside the bands (NULL too) count in the denominator and form no
    row.  ``percentage`` is text with exactly two decimals, rounded half-up
    on the exact decimal ratio.  The total is summed over the few band rows.
    """
    labels = [label for _, _, label in AGE_BANDS]
    counts = tx.groupBy(age_band(F.col("customer_age")).alias("age_range")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    counts = counts.withColumn("total", F.sum("transactions").over(Window.partitionBy()))
    pct = F.round(
        F.col("transactions").cast("decimal(20,0)") * 100 / F.col("total").cast("decimal(20,0)"), 2
    ).cast("decimal(22,2)")
    return (
        counts.where(F.col("age_range").isNotNull())
        .select("age_range", "transactions", pct.cast("string").alias("percentage"))
        .orderBy(band_order(F.col("age_range"), labels))
    )


def fraud_rate_by_account_age(tx: DataFrame) -> DataFrame:
    """Transactions, frauds and fraud ratio text ('8.066%') per account-age bucket."""
    bucket = band(F.col("account_age_days"), ACCOUNT_AGE_BUCKETS, "301+")
    counts = tx.groupBy(bucket.alias("account_age_bucket")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(is_fraud()).alias("fraudulent_transactions"),
    )
    ratio = F.concat(
        F.format_number(F.col("fraudulent_transactions") / F.col("total_transactions") * 100, 3),
        F.lit("%"),
    )
    return counts.select(
        "account_age_bucket", "total_transactions", "fraudulent_transactions", ratio.alias("fraud_ratio")
    ).orderBy("account_age_bucket")


def top_fraud_amounts_by_category(tx: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest fraudulent amounts per category, rounded after selection.

    Equal amounts stay separate rows.  The row-number limit is applied per
    task before the shuffle as well as after it, so a large category sends
    only ``n`` candidates per task.
    """
    w = Window.partitionBy("product_category").orderBy(F.desc("transaction_amount"))
    return (
        tx.where(is_fraud() & F.col("transaction_amount").isNotNull())
        .select("product_category", "transaction_amount")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("product_category", round_half_up(F.col("transaction_amount"), 2).alias("transaction_amount"))
    )


def fraud_by_time_slot(tx: DataFrame, hour_col: str = "transaction_hour") -> DataFrame:
    """Fraudulent transactions per time-of-day slot (NULL hours in '18-22')."""
    return (
        tx.where(is_fraud())
        .groupBy(time_slot(F.col(hour_col)).alias("time_slot"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def preferred_payment_by_amount(tx: DataFrame) -> DataFrame:
    """Most used payment method per amount band, over all transactions.

    Ties go to the method name first in ascending order, NULL last; a band
    won by the NULL method gives no row.  Ordered by band.
    """
    amount_band = band(F.col("transaction_amount"), AMOUNT_BANDS, "1000up")
    counts = tx.groupBy(amount_band.alias("amount_range"), "payment_method").agg(
        F.count(F.lit(1)).alias("transactions")
    )
    w = Window.partitionBy("amount_range").orderBy(
        F.desc("transactions"), F.asc_nulls_last("payment_method")
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where((F.col("rank") == 1) & F.col("payment_method").isNotNull())
        .select("amount_range", "payment_method", "transactions")
        .orderBy(band_order(F.col("amount_range"), AMOUNT_BAND_LABELS))
    )


def fraud_rate_by(tx: DataFrame, key: Column, name: str) -> DataFrame:
    """Transactions, frauds and fraud rate per value of ``key``."""
    return (
        tx.groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(is_fraud()).alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    )


def fraud_rate_by_age_band(tx: DataFrame) -> DataFrame:
    """Fraud rate per customer age band, 'unknown' for other ages and NULL."""
    return fraud_rate_by(tx, age_band(F.col("customer_age"), "unknown"), "age_range")


def fraud_rate_by_hour(tx: DataFrame) -> DataFrame:
    """Fraud rate per hour of day as stored in the hour column (NULL a group)."""
    return fraud_rate_by(tx, F.col("transaction_hour"), "hour")


def fraud_rate_by_address_mismatch(tx: DataFrame) -> DataFrame:
    """Fraud rate for shipping equal to billing address versus different.

    Text is compared exactly; two NULLs are equal, one NULL differs.
    """
    mismatch = ~F.col("shipping_address").eqNullSafe(F.col("billing_address"))
    return fraud_rate_by(tx, mismatch, "address_mismatch")


def fraud_rate_cube(tx: DataFrame) -> DataFrame:
    """Fraud counts and rate for every subset of category, method and device.

    ``cube`` expands each row to the 8 grouping sets before the partial
    aggregation; ``grouping()`` tells a subtotal from a NULL value.
    """
    return (
        tx.cube("product_category", "payment_method", "device_used")
        .agg(
            F.grouping("product_category").cast("boolean").alias("category_total"),
            F.grouping("payment_method").cast("boolean").alias("method_total"),
            F.grouping("device_used").cast("boolean").alias("device_total"),
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(is_fraud()).alias("frauds"),
        )
        .withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    )


def customer_fraud_risk_profile(tx: DataFrame) -> DataFrame:
    """Per customer: payments, frauds, spend, account age, addresses, night share.

    Every given row counts; pass distinct raw rows to count repeats once.
    Rows are summed up per customer and shipping address, then per customer,
    so one read gives the distinct addresses too and no set of them is held.
    """
    hour = F.col("transaction_hour")
    night = F.coalesce((hour == 23) | (hour <= 5), F.lit(False))
    per_address = tx.groupBy("customer_id", "shipping_address").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(is_fraud()).alias("frauds"),
        F.sum("transaction_amount").alias("total_amount"),
        F.max("account_age_days").alias("max_account_age"),
        F.count_if(night).alias("night_rows"),
    )
    return per_address.groupBy("customer_id").agg(
        F.sum("payments").alias("payments"),
        F.sum("frauds").alias("frauds"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_account_age").alias("max_account_age"),
        F.count("shipping_address").alias("addresses"),
        (F.sum("night_rows") / F.sum("payments")).alias("night_share"),
    )


def customer_payment_velocity(tx: DataFrame, window_hours: int = 24) -> DataFrame:
    """For each payment: the customer's payments in the prior ``window_hours``.

    payments_24h counts the customer's rows with time in [t - window, t],
    this row included; prior_amount_24h sums the other rows' amounts.

    Every payment is added at its time and taken off just after the window,
    so running sums give each window's content in time linear in the rows.
    Rows are cut into (customer, day) chunks: each chunk gets its own rows
    plus, as context only, the customer's rows of the previous day — enough
    to cover any window of at most a day.  Amounts are summed as decimals;
    one of 10^22 or more is no real amount and adds nothing.
    """
    if window_hours > 24:
        raise ValueError("chunks cover one previous day; window_hours must be <= 24")
    amount = F.coalesce(F.col("transaction_amount").try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    t = wall_clock_micros("transaction_date")
    rows = tx.where(F.col("transaction_date").isNotNull()).select(
        "transaction_id",
        "customer_id",
        F.col("transaction_date").alias("transaction_time"),
        amount.alias("amount"),
        t.alias("t"),
    )
    day = F.to_date("transaction_time")
    own = rows.withColumn("chunk_day", day).withColumn("own", F.lit(True))
    context = rows.withColumn("chunk_day", F.date_add(day, 1)).withColumn("own", F.lit(False))
    enters = F.struct("t", F.lit(1).alias("n"), F.col("amount").alias("change"), "own")
    leaves = F.struct(
        (F.col("t") + window_hours * 3600 * 1_000_000 + 1).alias("t"),
        F.lit(-1).alias("n"),
        (-F.col("amount")).alias("change"),
        F.lit(False).alias("own"),
    )
    steps = own.unionByName(context).select(
        "transaction_id", "customer_id", "transaction_time", "chunk_day", "amount", F.inline(F.array(enters, leaves))
    )
    so_far = (
        Window.partitionBy("customer_id", "chunk_day")
        .orderBy("t")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        steps.withColumn("payments_24h", F.sum("n").over(so_far))
        .withColumn("amount_24h", F.sum("change").over(so_far))
        .where(F.col("own"))
        .select(
            "transaction_id",
            "customer_id",
            "transaction_time",
            "payments_24h",
            (F.col("amount_24h") - F.col("amount")).cast("double").alias("prior_amount_24h"),
        )
    )
