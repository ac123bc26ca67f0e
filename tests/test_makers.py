"""Makers behind brands: links and monthly figures against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from basketlens.operators import makers
from basketlens.plans import maker_reports
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def names_of(brand: str) -> set[str]:
    plain = "".join(unicodedata.normalize("NFKC", brand).split()).lower()
    return {name for name in re.split("[()]", plain) if name}


def makers_of(brands, register: pd.DataFrame) -> dict[str, set[int]]:
    known = defaultdict(set)
    for maker, name in register.dropna(subset="name").itertuples(index=False):
        for part in names_of(name):
            known[part].add(maker)
    fits = {}
    for brand in brands:
        found = Counter(maker for name in names_of(brand) for maker in known[name])
        fits[brand] = {maker for maker, names in found.items() if names == max(found.values())}
    return fits


def test_shared_names_go_to_the_maker_with_most_of_them(spark):
    register = spark.createDataFrame(
        [(1, "Zumi"), (1, "博佳"), (2, "ＺＵ MI "), (2, "联睿"), (3, "kaost"), (3, "海天"), (4, None)], "maker_id long, name string"
    )
    brands = spark.createDataFrame([("zumi",), ("博佳（ZUMI）",), ("海天",), ("新（ZUMI）",), ("x",), (" ",), (None,)], "brand string")
    got = sorted(map(tuple, makers.brand_makers(brands, register).collect()))
    assert got == sorted([("zumi", 1), ("zumi", 2), ("博佳（ZUMI）", 1), ("海天", 3), ("新（ZUMI）", 1), ("新（ZUMI）", 2)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_brands_have_a_maker_or_a_name_in_common(spark, folder):
    register = pd.read_parquet(f"{data_dir(folder)}/brand_register.parquet")
    click = pd.read_parquet(f"{data_dir(folder)}/shop_events.parquet", columns=["brand"]).brand.dropna().unique()
    sold = pd.read_parquet(f"{data_dir(folder)}/order_lines.parquet", columns=["brandname"]).brandname.dropna().unique()
    click_makers, sold_makers = makers_of(click, register), makers_of(sold, register)
    expected = {}
    for brand in click:
        for other in sold:
            latin = re.search(r"\(([^)]*)\)", unicodedata.normalize("NFKC", other))
            same = bool(latin) and latin[1].strip().lower() == brand.strip().lower() != ""
            common = click_makers[brand] & sold_makers[other]
            if common or same and not (click_makers[brand] and sold_makers[other]):
                expected[brand, other] = (min(common, default=None), brand.strip().lower() if same else None)
    rows = maker_reports.brand_entity_resolution(spark, data_dir(folder)).collect()
    assert {(r.brand, r.sales_brand): (r.maker_id, r.match_key) for r in rows} == expected
    assert len(rows) == len(expected) and any(r.match_key is None for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_figures_of_makers(spark, duck, folder):
    register = pd.read_parquet(f"{data_dir(folder)}/brand_register.parquet")
    figures = defaultdict(lambda: [0, 0, 0.0])
    clicks = duck(folder).execute(
        """SELECT brand, date_trunc('month', try_strptime(event_time[:19], '%Y-%m-%d %H:%M:%S'))::DATE AS month,
                  count(*) FILTER (WHERE event_type = 'view'), count(*) FILTER (WHERE contains(event_type, 'purchase'))
           FROM shop_events WHERE brand IS NOT NULL GROUP BY ALL HAVING month IS NOT NULL"""
    ).fetchall()
    sold = duck(folder).execute(
        r"""SELECT brandname, date_trunc('month', try_strptime(sale_ord_tm, '%Y-%m-%d %H:%M:%S'))::DATE AS month,
                   coalesce(sum(CASE WHEN regexp_full_match(trim(sale_qtty), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN sale_qtty::DOUBLE END), 0)
            FROM order_lines WHERE brandname IS NOT NULL GROUP BY ALL HAVING month IS NOT NULL"""
    ).fetchall()
    fits = makers_of({row[0] for row in clicks + sold}, register)
    for brand, month, views, purchases in clicks:
        for maker in fits[brand]:
            figures[maker, month][0] += views
            figures[maker, month][1] += purchases
    for brand, month, units in sold:
        for maker in fits[brand]:
            figures[maker, month][2] += units
    rows = maker_reports.maker_interest_and_sales(spark, data_dir(folder)).collect()
    assert_same_rows(rows, [(*key, *values) for key, values in figures.items()])
    assert isinstance(rows[0].month, dt.date)
