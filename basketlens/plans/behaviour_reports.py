"""Clickstream reports over ``<data_dir>/shop_events.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import behaviour, sessions
from basketlens.operators.prepare import type_shop_events
from basketlens.plans import inputs
from basketlens.plans.sql_common import SHOP_EVENTS_TYPED_SQL as _EV
from basketlens.sources.workspace import work_path

_PURCHASE = "coalesce(contains(event_type, 'purchase'), false)"


def _half_up(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def top_brands_by_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five brands with the most purchase events."""
    return behaviour.top_brands_by_purchases(inputs.shop_events(spark, data_dir))


TOP_BRANDS_BY_PURCHASES_SQL = f"""
SELECT brand, count(*) AS purchases FROM shop_events
WHERE {_PURCHASE} AND brand IS NOT NULL
GROUP BY brand ORDER BY purchases DESC, brand ASC LIMIT 5
"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer recency, frequency, monetary, score and tier as of 2019-12-01."""
    return behaviour.rfm_scores(inputs.shop_events(spark, data_dir))


RFM_SCORES_SQL = f"""
WITH ev AS ({_EV}),
u AS (
  SELECT user_id, max(event_date) AS last_date,
         count(*) FILTER (WHERE {_PURCHASE}) AS frequency,
         sum(CASE WHEN {_PURCHASE} THEN price END) AS spend
  FROM ev WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (
  SELECT user_id, CAST(date '2019-12-01' - last_date AS INTEGER) AS recency, frequency,
         {_half_up('spend', 2)} AS monetary
  FROM u WHERE frequency > 0),
t AS (SELECT *, {_half_up('100 - recency + frequency + monetary', 2)} AS score FROM s)
SELECT user_id, recency, frequency, monetary, score,
  CASE WHEN score > 300 THEN '重要价值用户' WHEN score > 220 THEN '重要发展用户'
       WHEN score > 190 THEN '重要挽留用户' WHEN score > 160 THEN '一般价值用户'
       WHEN score > 130 THEN '一般发展用户' WHEN score > 100 THEN '一般挽留用户'
       WHEN score > 1 THEN '一般用户' END AS segment
FROM t
"""


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per RFM value tier as of 2019-12-01."""
    return behaviour.rfm_segment_counts(inputs.shop_events(spark, data_dir))


RFM_SEGMENT_COUNTS_SQL = f"""
WITH r AS ({RFM_SCORES_SQL})
SELECT segment, count(*) AS users FROM r GROUP BY segment ORDER BY segment NULLS FIRST
"""


def user_recency_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each user's latest purchase, as of 2019-12-01."""
    return behaviour.user_recency_of_purchase(inputs.shop_events(spark, data_dir))


USER_RECENCY_OF_PURCHASE_SQL = f"""
WITH ev AS ({_EV})
SELECT user_id, max(event_date) AS last_purchase_date,
       CAST(date '2019-12-01' - max(event_date) AS INTEGER) AS recency
FROM ev WHERE user_id IS NOT NULL AND {_PURCHASE} AND event_date IS NOT NULL
GROUP BY user_id
"""


def hourly_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per hour of 2019-11-12."""
    day = "2019-11-12"
    return behaviour.hourly_purchase_revenue(inputs.shop_events(spark, data_dir, days=(day, day)), day)


HOURLY_PURCHASE_REVENUE_SQL = f"""
WITH ev AS ({_EV})
SELECT CAST(hour(event_time) AS INTEGER) AS event_hour, {_half_up('sum(price)', 2)} AS revenue
FROM ev WHERE event_date = date '2019-11-12' AND {_PURCHASE}
GROUP BY 1 ORDER BY 1
"""


def hourly_purchase_revenue_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and revenue per date and hour."""
    return behaviour.hourly_purchase_revenue_all_days(inputs.shop_events(spark, data_dir))


HOURLY_PURCHASE_REVENUE_ALL_DAYS_SQL = f"""
WITH ev AS ({_EV})
SELECT event_date, CAST(hour(event_time) AS INTEGER) AS event_hour, count(*) AS purchases,
       {_half_up('sum(price)', 2)} AS revenue
FROM ev WHERE {_PURCHASE} AND event_time IS NOT NULL
GROUP BY 1, 2
"""


def daily_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase share of each day's events, 2019-11-11 to 2019-11-17."""
    start, end = "2019-11-11", "2019-11-17"
    return behaviour.daily_purchase_rate(inputs.shop_events(spark, data_dir, days=(start, end)), start, end)


DAILY_PURCHASE_RATE_SQL = f"""
WITH ev AS ({_EV})
SELECT event_date,
       {_half_up('(count(*) FILTER (WHERE ' + _PURCHASE + '))::DOUBLE / count(*)', 5)} AS purchase_rate
FROM ev WHERE event_date BETWEEN date '2019-11-11' AND date '2019-11-17'
GROUP BY event_date HAVING count(*) FILTER (WHERE {_PURCHASE}) > 0
ORDER BY event_date
"""


def event_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per stored event type, without cart removals."""
    return behaviour.event_funnel_counts(inputs.shop_events(spark, data_dir))


EVENT_FUNNEL_COUNTS_SQL = """
SELECT event_type, count(*) AS events FROM shop_events
WHERE event_type IS NOT NULL AND NOT contains(event_type, 'remove_from_cart')
GROUP BY event_type
"""


def week_over_week_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's purchase rate from 2019-11-11 against one week later."""
    start = "2019-11-11"
    events = inputs.shop_events(spark, data_dir, days=(start, "2019-11-24"))
    return behaviour.week_over_week_purchase_rate(events, start)


WEEK_OVER_WEEK_PURCHASE_RATE_SQL = f"""
WITH ev AS ({_EV}),
r AS (SELECT event_date, (count(*) FILTER (WHERE {_PURCHASE}))::DOUBLE / count(*) AS rate
      FROM ev WHERE event_date IS NOT NULL GROUP BY event_date),
o AS (SELECT CAST(i AS INTEGER) AS day_offset, CAST(date '2019-11-11' + CAST(i AS INTEGER) AS DATE) AS first_date,
             CAST(date '2019-11-18' + CAST(i AS INTEGER) AS DATE) AS second_date FROM range(7) t(i))
SELECT o.day_offset, o.first_date, a.rate AS first_rate, o.second_date, b.rate AS second_rate,
       b.rate - a.rate AS change
FROM o LEFT JOIN r a ON a.event_date = o.first_date LEFT JOIN r b ON b.event_date = o.second_date
"""


def user_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users at view, cart and purchase, with step conversion."""
    return behaviour.user_conversion_funnel(inputs.shop_events(spark, data_dir))


USER_CONVERSION_FUNNEL_SQL = f"""
WITH u AS (
  SELECT user_id,
    max(CASE WHEN coalesce(contains(event_type, 'view'), false) THEN 1 ELSE 0 END) AS v,
    max(CASE WHEN coalesce(contains(event_type, 'cart') AND NOT contains(event_type, 'remove_from_cart'), false) THEN 1 ELSE 0 END) AS c,
    max(CASE WHEN {_PURCHASE} THEN 1 ELSE 0 END) AS p
  FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT coalesce(sum(v), 0) AS v, coalesce(sum(c), 0) AS c, coalesce(sum(p), 0) AS p FROM u)
SELECT 'view' AS stage, 1 AS stage_order, CAST(v AS BIGINT) AS users, CAST(NULL AS DOUBLE) AS conversion FROM t
UNION ALL SELECT 'cart', 2, CAST(c AS BIGINT), CASE WHEN v > 0 THEN c::DOUBLE / v END FROM t
UNION ALL SELECT 'purchase', 3, CAST(p AS BIGINT), CASE WHEN c > 0 THEN p::DOUBLE / c END FROM t
"""


def top_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five brands with the most purchases in each top-level category."""
    return behaviour.top_brands_per_category(inputs.shop_events(spark, data_dir))


TOP_BRANDS_PER_CATEGORY_SQL = f"""
WITH c AS (
  SELECT split_part(category_code, '.', 1) AS top_category, brand, count(*) AS purchases
  FROM shop_events WHERE {_PURCHASE} AND category_code IS NOT NULL AND brand IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY top_category ORDER BY purchases DESC, brand ASC) AS INTEGER) AS brand_rank FROM c)
SELECT top_category, brand_rank, brand, purchases FROM r WHERE brand_rank <= 5
"""


def repeat_buyer_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly buyers and the share buying on two or more days."""
    return behaviour.repeat_buyer_rate_by_month(inputs.shop_events(spark, data_dir))


REPEAT_BUYER_RATE_BY_MONTH_SQL = f"""
WITH ev AS ({_EV}),
u AS (SELECT date_trunc('month', event_date)::DATE AS month, user_id, count(DISTINCT event_date) AS days
      FROM ev WHERE {_PURCHASE} AND user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE days >= 2))::DOUBLE / count(*) AS repeat_rate
FROM u GROUP BY month
"""


def first_purchase_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly first-purchase cohorts and their buyers in later weeks."""
    return behaviour.first_purchase_cohort_retention(inputs.shop_events(spark, data_dir))


FIRST_PURCHASE_COHORT_RETENTION_SQL = f"""
WITH ev AS ({_EV}),
w AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week
      FROM ev WHERE {_PURCHASE} AND user_id IS NOT NULL AND event_date IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
a AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_after, count(*) AS active_buyers
      FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT a.cohort_week, a.weeks_after, s.cohort_size, a.active_buyers,
       a.active_buyers::DOUBLE / s.cohort_size AS retention
FROM a JOIN s USING (cohort_week)
"""


def brand_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand and day, purchase revenue of the day and trailing seven days."""
    return behaviour.brand_rolling_revenue(inputs.shop_events(spark, data_dir))


BRAND_ROLLING_REVENUE_SQL = f"""
WITH ev AS ({_EV}),
d AS (SELECT brand, event_date, coalesce(sum(price), 0.0) AS revenue FROM ev
      WHERE {_PURCHASE} AND brand IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2)
SELECT a.brand, a.event_date, a.revenue, sum(b.revenue) AS revenue_7d
FROM d a JOIN d b ON a.brand = b.brand AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
GROUP BY a.brand, a.event_date, a.revenue
"""


def crawler_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with over 2% of all rows and their share of each day's rows."""
    counts = behaviour.user_day_counts(inputs.shop_events(spark, data_dir))
    path = work_path(spark, "user_day_counts")
    counts.write.parquet(path)
    return behaviour.crawler_traffic_share(spark.read.schema(counts.schema).parquet(path))


CRAWLER_TRAFFIC_SHARE_SQL = f"""
WITH ev AS ({_EV}),
h AS (SELECT user_id FROM shop_events WHERE user_id IS NOT NULL GROUP BY user_id
      HAVING count(*) > 0.02 * (SELECT count(*) FROM shop_events)),
d AS (SELECT event_date, count(*) AS n FROM ev WHERE event_date IS NOT NULL GROUP BY 1)
SELECT ev.user_id, ev.event_date, count(*) AS events, count(*)::DOUBLE / d.n AS day_share,
       count(*) FILTER (WHERE event_type = 'view') AS views
FROM ev JOIN h USING (user_id) JOIN d USING (event_date)
GROUP BY ev.user_id, ev.event_date, d.n
"""


def cart_abandonment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's carted products not bought within seven days."""
    return behaviour.cart_abandonment_by_day(inputs.shop_events(spark, data_dir))


CART_ABANDONMENT_BY_DAY_SQL = f"""
WITH ev AS ({_EV}),
c AS (SELECT user_id, product_id, event_date AS cart_date, min(event_time) AS cart_time FROM ev
      WHERE event_type = 'cart' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT user_id, product_id, event_time FROM ev
      WHERE {_PURCHASE} AND user_id IS NOT NULL AND event_time IS NOT NULL),
b AS (SELECT c.*, EXISTS (SELECT 1 FROM p WHERE p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_time >= c.cart_time AND p.event_time <= c.cart_time + INTERVAL 168 HOUR) AS bought FROM c)
SELECT cart_date, count(*) AS carted_pairs, count(*) FILTER (WHERE NOT bought) AS abandoned_pairs,
       (count(*) FILTER (WHERE NOT bought))::DOUBLE / count(*) AS abandonment_rate
FROM b GROUP BY cart_date
"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from event times with a 30-minute inactivity gap."""
    return sessions.sessionize(inputs.shop_events(spark, data_dir, distinct=True))


SESSIONIZE_EVENTS_SQL = f"""
WITH ev AS (SELECT * FROM ({_EV.replace('FROM shop_events', 'FROM (SELECT DISTINCT * FROM shop_events)')})
            WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                       OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts FROM ev),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE {_PURCHASE}) AS purchases
FROM n GROUP BY user_id, sid
"""


def session_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, sessions that viewed, carted and purchased."""
    return sessions.session_funnel_by_day(inputs.shop_events(spark, data_dir))


SESSION_FUNNEL_BY_DAY_SQL = f"""
WITH ev AS ({_EV}),
s AS (SELECT user_session, min(event_time) AS first_time,
        max(CASE WHEN coalesce(contains(event_type, 'view'), false) THEN 1 ELSE 0 END) AS v,
        max(CASE WHEN coalesce(contains(event_type, 'cart') AND NOT contains(event_type, 'remove_from_cart'), false) THEN 1 ELSE 0 END) AS c,
        max(CASE WHEN {_PURCHASE} THEN 1 ELSE 0 END) AS p
      FROM ev WHERE user_session IS NOT NULL GROUP BY user_session)
SELECT CAST(first_time AS DATE) AS session_date, count(*) AS sessions, CAST(sum(v) AS BIGINT) AS viewing,
       CAST(sum(c) AS BIGINT) AS carting, CAST(sum(p) AS BIGINT) AS purchasing,
       count(*) FILTER (WHERE c = 1 AND p = 1) AS carted_then_bought
FROM s WHERE first_time IS NOT NULL GROUP BY 1
"""


def brand_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases and purchases per view for every brand."""
    return behaviour.brand_conversion_rates(inputs.shop_events(spark, data_dir))


BRAND_CONVERSION_RATES_SQL = f"""
SELECT brand, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE {_PURCHASE}) AS purchases,
       CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
            THEN (count(*) FILTER (WHERE {_PURCHASE}))::DOUBLE / count(*) FILTER (WHERE event_type = 'view') END
         AS purchases_per_view
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
"""


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, rows that arrived over an hour after later-timed rows."""
    raw = inputs.raw_table(spark, data_dir, "shop_events", arrival=True)
    return sessions.late_arrivals_by_day(type_shop_events(raw))


def sale_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the 2019-11-11 sale week against their lowest price of the 30 days before."""
    return behaviour.sale_price_check(inputs.shop_events(spark, data_dir, days=("2019-10-12", "2019-11-17")))


SALE_PRICE_CHECK_SQL = f"""
WITH p AS (SELECT product_id,
    min(price) FILTER (WHERE event_date >= date '2019-11-11') AS sale_price,
    min(price) FILTER (WHERE event_date < date '2019-11-11') AS earlier_price
  FROM ({_EV}) ev WHERE price > 0 AND event_date BETWEEN date '2019-10-12' AND date '2019-11-17' GROUP BY product_id)
SELECT *, (earlier_price - sale_price) / earlier_price AS price_cut, sale_price < earlier_price AS is_cheaper
FROM p WHERE sale_price IS NOT NULL
"""
