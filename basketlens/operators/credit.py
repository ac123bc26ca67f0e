"""Credit of product categories for purchases, by what would be lost without them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.behaviour import is_purchase
from basketlens.operators.products import automated_users

#: Different steps that are solved at once.  All pairs of a thousand categories are as many.
MOST_STEPS = 1_000_000
#: Categories of these steps: their matrix takes 200 MB.
MOST_CATEGORIES = 5000


def category_steps(events: DataFrame) -> DataFrame:
    """How often sessions step from one viewed category to the next: from_category, to_category, bought, steps.

    A path starts from NULL and ends in NULL with ``bought`` true or false.
    It ends with the views at the time of the session's first purchase.  Rows
    of automated users, without a session or without a time don't count.  The
    windows see one row per session, second and category, however many events
    it has.
    """
    category = F.substring_index("category_code", ".", 1)
    moments = (
        events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
        .join(F.broadcast(automated_users(events)), "user_id", "left_anti")
        .where((F.col("event_type") == "view") | is_purchase())
        .groupBy("user_session", "event_time", category.alias("category"))
        .agg(F.max(F.col("event_type") == "view").alias("viewed"), F.max(is_purchase()).alias("bought"))
    )
    first_purchase = F.min(F.when(F.col("bought"), F.col("event_time"))).over(Window.partitionBy("user_session"))
    views = moments.withColumn("first_purchase", first_purchase).where(
        F.col("viewed") & F.col("category").isNotNull()
        & (F.col("first_purchase").isNull() | (F.col("event_time") <= F.col("first_purchase")))
    )
    by_time = Window.partitionBy("user_session").orderBy("event_time", "category")
    before, after = F.lag("category").over(by_time), F.lead("event_time").over(by_time)

    def step(start: F.Column, end: F.Column, bought: F.Column) -> F.Column:
        return F.struct(start.alias("from_category"), end.alias("to_category"), bought.alias("bought"))

    nothing = F.lit(None)
    enters = F.when(~F.col("category").eqNullSafe(F.col("before")), step(F.col("before"), F.col("category"), nothing.cast("boolean")))
    ends = F.when(F.col("after").isNull(), step(F.col("category"), nothing.cast("string"), F.col("first_purchase").isNotNull()))
    return (
        views.select("category", "first_purchase", before.alias("before"), after.alias("after"))
        .select(F.inline(F.array_compact(F.array(enters, ends))))
        .groupBy("from_category", "to_category", "bought")
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """category, removal_effect and credit from the counts of ``category_steps``.

    Without a category, the purchases are lost that pass it: the chance of
    ever coming to it times the chance of buying from there.
    """
    inner = steps[steps.to_category.notna()]
    names = sorted(inner.to_category.unique())
    if len(names) > MOST_CATEGORIES:
        raise ValueError(f"more than {MOST_CATEGORIES} categories")
    sold = steps[steps.bought.eq(True)]
    if sold.empty:
        return pd.DataFrame({"category": [], "removal_effect": [], "credit": []})
    place = pd.Series(range(len(names)), index=names)
    leaving = steps[steps.from_category.notna()].groupby("from_category").steps.sum().reindex(names).to_numpy(float)
    moves = np.zeros((len(names), len(names)))
    between = inner[inner.from_category.notna()]
    moves[place[between.from_category], place[between.to_category]] = between.steps
    starts = inner[inner.from_category.isna()].set_index("to_category").steps.reindex(names, fill_value=0).to_numpy(float)
    buys = sold.set_index("from_category").steps.reindex(names, fill_value=0).to_numpy(float)
    # Mean visits to each category (column) of a path that is in another (row).
    visits = np.linalg.inv(np.eye(len(names)) - moves / leaving[:, None])
    start = starts / starts.sum()
    buying = visits @ (buys / leaving)
    coming = (start @ visits) / np.diag(visits)
    effect = coming * buying / (start @ buying)
    return pd.DataFrame({"category": names, "removal_effect": effect, "credit": effect / effect.sum() * buys.sum()})


def category_purchase_credit(events: DataFrame, most_steps: int = MOST_STEPS) -> DataFrame:
    """Per product category: removal_effect, the share of purchases lost if shoppers left instead of coming to it, and credit.

    The credits add up to the sessions that bought.  Sessions are counted on
    the executors; only the steps between categories are solved in one place.
    More than ``most_steps`` different ones raise an error.
    """
    steps = category_steps(events).limit(most_steps + 1).toPandas()
    if len(steps) > most_steps:
        raise ValueError(f"more than {most_steps} different steps between categories")
    return events.sparkSession.createDataFrame(
        removal_effects(steps), "category string, removal_effect double, credit double"
    )
