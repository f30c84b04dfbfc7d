"""Product suggestions: complete, never bought before, and as good as the most popular products."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sqlcompare import duck
from tallyspark.operators import recommend
from tallyspark.plans.suggestions import suggest_products

BOUGHT_SQL = """
SELECT DISTINCT cust_key, item_number, date_key FROM salesdata WHERE date_key IS NOT NULL AND cust_key IS NOT NULL
  AND item_number NOT IN (' ', repeat(' ', 25)) AND coalesce(sales_quantity, 0) >= 0
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_suggestions(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bought = duck(root).sql(BOUGHT_SQL).fetchall()
    found: dict = {}
    for row in suggest_products(spark, root).orderBy("rank").collect():
        found.setdefault(row.as_of, {}).setdefault(row.cust_key, []).append((row["rank"], row.item_number))
    assert [str(day) for day in sorted(found)] == ["2019-07-01", "2020-01-01"]
    for as_of, customers in found.items():
        own, buyers = {}, {}
        for customer, item, day in bought:
            if day < as_of:
                own.setdefault(customer, set()).add(item)
                buyers.setdefault(item, set()).add(customer)
        assert set(customers) == set(own)
        for customer, rows in customers.items():
            assert [rank for rank, _ in rows] == list(range(1, 1 + min(10, len(buyers) - len(own[customer]))))
            items = {item for _, item in rows}
            assert len(items) == len(rows) and items <= set(buyers) - own[customer]
        if as_of == min(found):
            popular = sorted(buyers, key=lambda item: (-len(buyers[item]), item))
            later = {(customer, item) for customer, item, day in bought if day >= as_of}
            hits = sum((customer, item) in later for customer, rows in customers.items() for _, item in rows)
            simple = sum((c, item) in later for c in own for item in [p for p in popular if p not in own[c]][:10])
            assert hits >= 0.9 * simple


def test_taste_is_found(spark, monkeypatch):
    """Customers who buy only odd or only even products get more of the same."""
    monkeypatch.setattr(recommend, "PRODUCT_STRIPE", 15)
    random = np.random.default_rng(1)
    pairs = [(c, int(p)) for c in range(80) for p in random.choice(np.arange(c % 2, 40, 2), 10, replace=False)]
    found = recommend.likely_products(spark.createDataFrame(pairs, "customer int, product int"), 5, [1.0, 0.0]).collect()
    assert len(found) == 2 * 5 * 80 and not {(r.customer, r["product"]) for r in found} & set(pairs)
    share = {w: np.mean([r.customer % 2 == r["product"] % 2 for r in found if r.weight == w]) for w in (0.0, 1.0)}
    assert share[1.0] > 0.95 > share[0.0]


def test_numbers_have_no_gaps(spark):
    table = spark.range(0, 1000, 1, 7).selectExpr("id % 300 as key")
    found = recommend.numbered(table, "n").collect()
    assert sorted(r.n for r in found) == list(range(300)) == sorted(r.key for r in found)
