"""Fraud-profile reports over ``<data_dir>/payments.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import fraud, release, rings
from basketlens.plans import inputs
from basketlens.plans.sql_common import PAYMENTS_TYPED_SQL as _TX
from basketlens.sources.workspace import work_folder, work_path

_FRAUD = "coalesce(is_fraudulent = 1, false)"


def _half_up(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def transactions_by_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per customer age band and their share of all transactions."""
    return fraud.transactions_by_age_range(inputs.payments(spark, data_dir))


TRANSACTIONS_BY_AGE_RANGE_SQL = f"""
WITH t AS ({_TX}),
b AS (SELECT CASE WHEN customer_age BETWEEN 0 AND 18 THEN '0-18' WHEN customer_age BETWEEN 19 AND 35 THEN '19-35'
                  WHEN customer_age BETWEEN 36 AND 51 THEN '36-51' WHEN customer_age BETWEEN 52 AND 100 THEN '52-100' END AS age_range
      FROM t)
SELECT age_range, count(*) AS transactions,
       CAST(round(CAST(count(*) AS DECIMAL(38,10)) * 100 / (SELECT count(*) FROM payments), 2) AS DECIMAL(22,2))::VARCHAR AS percentage
FROM b WHERE age_range IS NOT NULL GROUP BY age_range ORDER BY age_range
"""


def fraud_rate_by_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud ratio per account-age bucket."""
    return fraud.fraud_rate_by_account_age(inputs.payments(spark, data_dir))


FRAUD_RATE_BY_ACCOUNT_AGE_SQL = f"""
WITH t AS ({_TX}),
b AS (SELECT CASE WHEN account_age_days <= 100 THEN '0-100' WHEN account_age_days <= 300 THEN '101-300' ELSE '301+' END AS bucket,
             is_fraudulent FROM t)
SELECT bucket AS account_age_bucket, count(*) AS total_transactions,
       count(*) FILTER (WHERE {_FRAUD}) AS fraudulent_transactions,
       printf('%,.3f', (count(*) FILTER (WHERE {_FRAUD}))::DOUBLE / count(*) * 100) || '%' AS fraud_ratio
FROM b GROUP BY bucket ORDER BY bucket
"""


def top_fraud_amounts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest fraudulent amounts per product category."""
    return fraud.top_fraud_amounts_by_category(inputs.payments(spark, data_dir))


TOP_FRAUD_AMOUNTS_BY_CATEGORY_SQL = f"""
WITH t AS ({_TX}),
r AS (SELECT product_category, transaction_amount,
             row_number() OVER (PARTITION BY product_category ORDER BY transaction_amount DESC) AS rn
      FROM t WHERE {_FRAUD} AND transaction_amount IS NOT NULL)
SELECT product_category, {_half_up('transaction_amount', 2)} AS transaction_amount FROM r WHERE rn <= 5
"""


def fraud_by_time_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraudulent transactions per time-of-day slot."""
    return fraud.fraud_by_time_slot(inputs.payments(spark, data_dir))


FRAUD_BY_TIME_SLOT_SQL = f"""
WITH t AS ({_TX})
SELECT CASE WHEN transaction_hour >= 23 OR transaction_hour <= 5 THEN '23-5'
            WHEN transaction_hour BETWEEN 6 AND 10 THEN '6-10'
            WHEN transaction_hour BETWEEN 11 AND 17 THEN '11-17' ELSE '18-22' END AS time_slot,
       count(*) AS transactions
FROM t WHERE {_FRAUD} GROUP BY 1
"""


def preferred_payment_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used payment method per amount band."""
    return fraud.preferred_payment_by_amount(inputs.payments(spark, data_dir))


PREFERRED_PAYMENT_BY_AMOUNT_SQL = f"""
WITH t AS ({_TX}),
c AS (SELECT CASE WHEN transaction_amount <= 100 THEN '0-100' WHEN transaction_amount <= 500 THEN '101-500'
                  WHEN transaction_amount <= 1000 THEN '501-1000' ELSE '1000up' END AS amount_range,
             payment_method, count(*) AS transactions FROM t GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY amount_range ORDER BY transactions DESC, payment_method ASC NULLS LAST) AS rn FROM c)
SELECT amount_range, payment_method, transactions FROM r
WHERE rn = 1 AND payment_method IS NOT NULL
ORDER BY CASE amount_range WHEN '0-100' THEN 0 WHEN '101-500' THEN 1 WHEN '501-1000' THEN 2 ELSE 3 END
"""


def fraud_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per customer age band, with an unknown band."""
    return fraud.fraud_rate_by_age_band(inputs.payments(spark, data_dir))


FRAUD_RATE_BY_AGE_BAND_SQL = f"""
WITH t AS ({_TX})
SELECT CASE WHEN customer_age BETWEEN 0 AND 18 THEN '0-18' WHEN customer_age BETWEEN 19 AND 35 THEN '19-35'
            WHEN customer_age BETWEEN 36 AND 51 THEN '36-51' WHEN customer_age BETWEEN 52 AND 100 THEN '52-100'
            ELSE 'unknown' END AS age_range,
       count(*) AS transactions, count(*) FILTER (WHERE {_FRAUD}) AS frauds,
       (count(*) FILTER (WHERE {_FRAUD}))::DOUBLE / count(*) AS fraud_rate
FROM t GROUP BY 1
"""


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per hour of day."""
    return fraud.fraud_rate_by_hour(inputs.payments(spark, data_dir))


FRAUD_RATE_BY_HOUR_SQL = f"""
WITH t AS ({_TX})
SELECT transaction_hour AS hour, count(*) AS transactions, count(*) FILTER (WHERE {_FRAUD}) AS frauds,
       (count(*) FILTER (WHERE {_FRAUD}))::DOUBLE / count(*) AS fraud_rate
FROM t GROUP BY 1
"""


def fraud_rate_by_address_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate for payments shipped to the billing address versus elsewhere."""
    return fraud.fraud_rate_by_address_mismatch(inputs.payments(spark, data_dir))


FRAUD_RATE_BY_ADDRESS_MISMATCH_SQL = f"""
WITH t AS ({_TX})
SELECT shipping_address IS DISTINCT FROM billing_address AS address_mismatch,
       count(*) AS transactions, count(*) FILTER (WHERE {_FRAUD}) AS frauds,
       (count(*) FILTER (WHERE {_FRAUD}))::DOUBLE / count(*) AS fraud_rate
FROM t GROUP BY 1
"""


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud counts and rate over every subset of category, method and device."""
    return fraud.fraud_rate_cube(inputs.payments(spark, data_dir))


FRAUD_RATE_CUBE_SQL = f"""
WITH t AS ({_TX})
SELECT product_category, payment_method, device_used,
       grouping(product_category) = 1 AS category_total, grouping(payment_method) = 1 AS method_total,
       grouping(device_used) = 1 AS device_total,
       count(*) AS transactions, count(*) FILTER (WHERE {_FRAUD}) AS frauds,
       (count(*) FILTER (WHERE {_FRAUD}))::DOUBLE / count(*) AS fraud_rate
FROM t GROUP BY CUBE (product_category, payment_method, device_used)
"""


def customer_fraud_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: payments, frauds, spend, account age, addresses, night share."""
    return fraud.customer_fraud_risk_profile(inputs.payments(spark, data_dir, distinct=True))


CUSTOMER_FRAUD_RISK_PROFILE_SQL = f"""
WITH t AS ({_TX.replace('FROM payments', 'FROM (SELECT DISTINCT * FROM payments)')})
SELECT customer_id, count(*) AS payments, count(*) FILTER (WHERE {_FRAUD}) AS frauds,
       sum(transaction_amount) AS total_amount, max(account_age_days) AS max_account_age,
       count(DISTINCT shipping_address) AS addresses,
       (count(*) FILTER (WHERE transaction_hour = 23 OR transaction_hour <= 5))::DOUBLE / count(*) AS night_share
FROM t GROUP BY customer_id
"""


def customer_payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every payment, the customer's payments in the 24 hours before it."""
    return fraud.customer_payment_velocity(inputs.payments(spark, data_dir, distinct=True))


CUSTOMER_PAYMENT_VELOCITY_SQL = f"""
WITH t AS (SELECT * FROM ({_TX.replace('FROM payments', 'FROM (SELECT DISTINCT * FROM payments)')})
           WHERE transaction_date IS NOT NULL)
SELECT a.transaction_id, a.customer_id, a.transaction_date AS transaction_time,
       count(*) AS payments_24h,
       coalesce(sum(b.transaction_amount), 0) - coalesce(a.transaction_amount, 0) AS prior_amount_24h
FROM t a JOIN t b ON a.customer_id = b.customer_id
  AND b.transaction_date BETWEEN a.transaction_date - INTERVAL 24 HOUR AND a.transaction_date
GROUP BY a.transaction_id, a.customer_id, a.transaction_date, a.transaction_amount, a.shipping_address,
         a.payment_method, a.product_category, a.quantity, a.customer_age, a.customer_location, a.device_used,
         a.ip_address, a.billing_address, a.is_fraudulent, a.account_age_days, a.transaction_hour
"""


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers connected through shared postal or IP addresses, with the frauds in each ring."""
    result = work_path(spark, "payment_rings")
    with work_folder(spark, "payment_rings_steps") as steps:
        rings.payment_rings(inputs.payments(spark, data_dir), steps).write.parquet(result)
    return spark.read.parquet(result)


PAYMENT_RINGS_SQL = rf"""
WITH RECURSIVE t AS MATERIALIZED ({_TX}),
a AS (SELECT customer_id, 'postal ' || lower(trim(regexp_replace(unnest([shipping_address, billing_address]), '\s+', ' ', 'g'))) AS address FROM t
      UNION SELECT customer_id, 'ip ' || date_trunc('week', transaction_date)::VARCHAR || ' ' || nullif(ip_address, '') FROM t),
f AS MATERIALIZED (SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY address) AS first FROM a WHERE address <> 'postal '),
l AS MATERIALIZED (SELECT customer_id AS x, first AS y FROM f WHERE x <> y UNION SELECT first, customer_id FROM f WHERE first <> customer_id),
reach AS (SELECT DISTINCT x AS customer_id, x AS other FROM l UNION SELECT reach.customer_id, l.y FROM reach JOIN l ON l.x = reach.other),
m AS (SELECT customer_id, min(other) AS ring_id FROM reach GROUP BY 1)
SELECT customer_id, ring_id, ring_customers, ring_payments, ring_frauds
FROM m JOIN (SELECT ring_id, count(DISTINCT customer_id) AS ring_customers, count(DISTINCT transaction_id) AS ring_payments,
                    count(DISTINCT transaction_id) FILTER (WHERE {_FRAUD}) AS ring_frauds
             FROM m JOIN t USING (customer_id) GROUP BY 1) USING (ring_id)
"""


def anonymous_payments_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments for sharing outside the shop, in which no fewer than ten customers share their traits."""
    return release.anonymous_payments(inputs.payments(spark, data_dir, distinct=True))


ANONYMOUS_PAYMENTS_RELEASE_SQL = f"""
WITH t AS (SELECT *, CASE WHEN customer_age BETWEEN 0 AND 18 THEN '0-18' WHEN customer_age BETWEEN 19 AND 35 THEN '19-35'
                          WHEN customer_age BETWEEN 36 AND 51 THEN '36-51' WHEN customer_age BETWEEN 52 AND 100 THEN '52-100' END AS age_range
           FROM ({_TX.replace('FROM payments', 'FROM (SELECT DISTINCT * FROM payments)')})),
r AS (SELECT * REPLACE (CASE WHEN (count(DISTINCT customer_id) OVER (PARTITION BY age_range, customer_location, device_used)) >= 10
                             THEN customer_location END AS customer_location) FROM t)
SELECT age_range, customer_location, device_used, payment_method, product_category,
       CASE WHEN transaction_amount <= 100 THEN '0-100' WHEN transaction_amount <= 500 THEN '101-500'
            WHEN transaction_amount <= 1000 THEN '501-1000' ELSE '1000up' END AS amount_range,
       is_fraudulent
FROM r QUALIFY (count(DISTINCT customer_id) OVER (PARTITION BY age_range, customer_location, device_used)) >= 10
"""
