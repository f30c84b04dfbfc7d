"""Shared customers against exact counts, and level shifts against trying every division."""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np
import pytest

from sqlcompare import duck
from tallyspark.plans import levels, loyalty


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_overlap_is_near_the_exact_counts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {row[:2]: row[2:] for row in duck(root).sql(loyalty.CUSTOMER_OVERLAP_SQL).fetchall()}
    found = {(r.class_a, r.class_b): tuple(r)[2:] for r in loyalty.customer_overlap(spark, root).collect()}
    assert set(found) == set(exact)
    for pair, (a, b, both) in exact.items():
        assert found[pair][0] == pytest.approx(a, rel=0.03) and found[pair][1] == pytest.approx(b, rel=0.03)
        assert abs(found[pair][2] - both) <= 0.03 * (a + b - both)


def test_summaries_of_parts_can_be_combined(spark, sf0001, tmp_path):
    sales = spark.read.parquet(f"{sf0001}/salesdata.parquet")
    loyalty.summarise_customers(sales, f"{tmp_path}/whole")
    for k in range(2):
        loyalty.summarise_customers(sales.where(f"row_no % 2 = {k}"), f"{tmp_path}/parts/part={k}")
    whole, parts = (sorted(loyalty.shared_customers(spark.read.parquet(f"{tmp_path}/{name}")).collect()) for name in ("whole", "parts"))
    assert whole == parts


def _best_division(values: np.ndarray) -> tuple[float, int]:
    n = len(values)
    price = 3 * np.sum(np.diff(values) ** 2) / (2 * (n - 1)) * math.log(n)
    best = (math.inf, 0)
    for periods in range(1, max(n // 6, 1) + 1):
        for cuts in combinations(range(6, n - 5), periods - 1):
            edges = [0, *cuts, n]
            if all(b - a >= 6 for a, b in zip(edges, edges[1:])) or periods == 1:
                cost = sum(np.sum((values[a:b] - values[a:b].mean()) ** 2) + price for a, b in zip(edges, edges[1:]))
                if cost < best[0] - 1e-9:
                    best = (cost, periods)
    return best


@pytest.mark.parametrize("count", [2, 6, 11, 12, 18, 27])
@pytest.mark.parametrize("seed", range(4))
def test_levels_are_the_best_division(count, seed):
    random = np.random.default_rng(seed)
    values = random.normal(10, 1, count) + np.repeat(random.choice([0, 4, 9], count), 1 + seed * 4)[:count]
    firsts = levels.split_levels(values)
    edges = [*firsts, count]
    price = 3 * np.sum(np.diff(values) ** 2) / (2 * (count - 1)) * math.log(count)
    cost = sum(np.sum((values[a:b] - values[a:b].mean()) ** 2) + price for a, b in zip(edges, edges[1:]))
    assert firsts[0] == 0 and (len(firsts) == 1 or min(np.diff(edges)) >= 6)
    assert (pytest.approx(cost), len(firsts)) == _best_division(values)


def test_steady_series_have_one_level():
    for values in (np.zeros(40), np.full(39, 0.1), np.ones(1)):
        assert levels.split_levels(values) == [0]
    assert levels.split_levels(np.repeat([1.0, 5.0], 12)) == [0, 12]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_cover_all_months_with_revenue(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    shares = duck(root).sql("""
        WITH d AS (SELECT DISTINCT source_file, row_no, date_trunc('month', date_key)::DATE AS month, sales_amount,
                          CASE WHEN item_class NOT IN (' ', repeat(' ', 25)) THEN item_class END AS item_class
                   FROM salesdata WHERE date_key NOT BETWEEN '2018-04-01' AND '2018-12-31' AND isfinite(sales_amount)),
        m AS (SELECT month, sum(sales_amount) AS whole FROM d GROUP BY 1 HAVING whole > 0)
        SELECT c.item_class, m.month, 100 * coalesce(sum(d.sales_amount), 0) / any_value(whole)
        FROM (SELECT DISTINCT item_class FROM d WHERE item_class IS NOT NULL) c CROSS JOIN m
        LEFT JOIN d ON d.item_class = c.item_class AND d.month = m.month GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()
    series: dict[str, list] = {}
    for item_class, month, share in shares:
        series.setdefault(item_class, []).append((month, share))
    expected = []
    for item_class, values in series.items():
        months, share = [m for m, _ in values], np.array([s for _, s in values])
        firsts = levels.split_levels(share)
        expected += [(item_class, months[a], months[b - 1], share[a:b].mean()) for a, b in zip(firsts, [*firsts[1:], len(months)])]
    found = sorted(tuple(r) for r in levels.revenue_level_shifts(spark, root).collect())
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected)]
    assert np.allclose([r[3] for r in found], [r[3] for r in sorted(expected)])
