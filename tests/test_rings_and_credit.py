"""Payment rings, releases without identities and category credit, on made-up rows and against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from basketlens.operators import credit, release, rings
from basketlens.operators.components import connected_components
from basketlens.plans import fraud_reports, product_reports
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

PAYMENT = (
    "transaction_id string, customer_id string, shipping_address string, billing_address string, "
    "ip_address string, transaction_date timestamp_ntz, is_fraudulent int"
)
EVENT = "user_session string, user_id long, event_time timestamp_ntz, event_type string, category_code string"


def test_components_of_chains_and_stars(spark, tmp_dir):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, (5, 9), (7, 9), (9, 5), (3, 3)], "a long, b long")
    got = dict(map(tuple, connected_components(links, f"{tmp_dir}/c").collect()))
    assert got == {i: 100 for i in range(100, 161)} | {5: 5, 7: 5, 9: 5}
    assert not connected_components(links.where("a = b"), f"{tmp_dir}/none").collect()


@pytest.mark.parametrize("parts", [1, 8])
def test_one_address_shared_by_a_third_of_all_customers(spark, tmp_dir, parts):
    """Made-up addresses: customers 0 to 299, every third at one of them; two more share an IP address."""
    monday = dt.datetime(2024, 1, 8)
    rows = [
        (f"t{i}", f"c{i:03}", " 1 Hill\n ROAD" if i % 6 == 0 else f"own {i}", "1 hill road" if i % 6 == 3 else None, "", monday, int(i == 6))
        for i in range(300)
    ]
    rows += [
        ("a", "c001", "", None, "10.0.0.1", monday, 1), ("b", "c002", "", None, "10.0.0.1", monday + dt.timedelta(6), None),
        ("c", "c004", "", None, "10.0.0.1", monday + dt.timedelta(7), 1), ("d", "c005", "", None, "10.0.0.1", None, 1),
    ]
    got = rings.payment_rings(spark.createDataFrame(rows, PAYMENT), tmp_dir, parts).collect()
    shared = [(f"c{i:03}", "c000", 100, 100, 1) for i in range(0, 300, 3)]
    assert_same_rows(got, [*shared, ("c001", "c001", 2, 4, 1), ("c002", "c001", 2, 4, 1)])


def test_released_combinations_stand_for_enough_customers(spark):
    """Made-up customers of three towns; the small towns only pass together, and one device not at all."""
    towns = ["A"] * 4 + ["B"] * 2 + [None] + ["C"]
    rows = [(f"c{i}", town, "mobile", 30, "card", "toys", 50.0, 0) for i, town in enumerate(towns)]
    rows += [("c0", "A", "tablet", 30, "card", "toys", 50.0, 0)] * 5
    tx = spark.createDataFrame(
        rows,
        "customer_id string, customer_location string, device_used string, customer_age int, payment_method string, "
        "product_category string, transaction_amount double, is_fraudulent int",
    )
    got = Counter((r.customer_location, r.device_used) for r in release.anonymous_payments(tx, k=4).collect())
    assert got == {("A", "mobile"): 4, (None, "mobile"): 4}


def _credit(paths: list[tuple[list[str], bool]]) -> dict[str, tuple[float, float]]:
    """Removal effects by following the chain step by step, once without each category."""
    steps = Counter()
    for path, bought in paths:
        steps.update(zip(["START", *path], [*path, "BOUGHT" if bought else "LEFT"]))
    names = sorted({c for path, _ in paths for c in path})
    states = ["START", *names, "BOUGHT", "LEFT"]

    def bought_share(without: str | None) -> float:
        chances = np.zeros((len(states), len(states)))
        for (a, b), n in steps.items():
            chances[states.index(a), states.index("LEFT" if b == without else b)] += n
        chances[[-2, -1], [-2, -1]] = 1
        chances /= chances.sum(axis=1, keepdims=True)
        return np.linalg.matrix_power(chances, 2**14)[0, -2]

    share = bought_share(None)
    effects = {c: 1 - bought_share(c) / share for c in names} if share else {}
    return {c: (e, e / sum(effects.values()) * sum(b for _, b in paths)) for c, e in effects.items()}


def test_credit_of_three_categories_worked_by_hand(spark):
    """Paths: a-b bought, a left, c bought.  Half of all steps from a lead to b, where all buy."""
    at = [dt.datetime(2019, 10, 1, 10, minute) for minute in range(5)]
    rows = [
        ("1", 1, at[0], "view", "a.x"), ("1", 1, at[1], "view", "a.y"), ("1", 1, at[2], "view", "b"), ("1", 1, at[2], "purchase", None),
        ("1", 1, at[3], "view", "c"), ("2", 2, at[0], "view", "a"), ("2", 2, at[1], "view", None), ("3", 3, at[0], "view", "c"),
        ("3", 3, at[1], "purchase_retry", "c"), ("4", 4, at[0], "purchase", "a"), (None, 5, at[0], "view", "d"), ("5", 5, None, "view", "d"),
    ]
    # Each user holds more than 2 % of these few rows, so rows of another kind make up the rest.
    rows += [(None, 100 + i, at[0], "cart", None) for i in range(300)]
    got = {r.category: (r.removal_effect, r.credit) for r in credit.category_purchase_credit(spark.createDataFrame(rows, EVENT)).collect()}
    # Two of three paths buy; without any one category, only one does.
    assert got == {c: pytest.approx((1 / 2, 2 / 3)) for c in "abc"}
    assert not credit.category_purchase_credit(spark.createDataFrame(rows[5:7] + rows[-300:], EVENT)).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_credit_matches_following_the_chain(spark, folder):
    events = pd.read_parquet(f"{data_dir(folder)}/shop_events.parquet")
    heavy = events.user_id.value_counts()
    events = events[~events.user_id.isin(heavy[heavy > 0.02 * len(events)].index) & events.user_session.notna()]
    events["time"] = pd.to_datetime(events.event_time.str[:19], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    events = events[events.time.notna()]
    events["category"] = events.category_code.str.split(".").str[0]
    bought = events[events.event_type.str.contains("purchase", na=False)].groupby("user_session").time.min()
    views = events[(events.event_type == "view") & events.category.notna()].sort_values(["time", "category"])
    paths = []
    for session, rows in views.groupby("user_session"):
        end = bought.get(session)
        path = [c for t, c in zip(rows.time, rows.category) if end is None or t <= end]
        path = [c for i, c in enumerate(path) if not i or path[i - 1] != c]
        if path:
            paths.append((path, end is not None))
    expected = [(c, *v) for c, v in _credit(paths).items()]
    assert expected
    assert_same_rows(product_reports.category_purchase_credit(spark, data_dir(folder)).collect(), expected, 7)


def test_steps_of_rings_are_deleted(spark):
    import os

    fraud_reports.payment_rings(spark, data_dir("sf0.001"))
    left = os.listdir(os.path.join(spark.conf.get("spark.checkpoint.dir"), "basketlens"))
    assert not [name for name in left if name.startswith("payment_rings_steps")]
