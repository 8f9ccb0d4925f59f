"""Frequently-bought-together pairs against a brute-force count over the same lines."""

import itertools
from collections import Counter

import pytest

from starforge.operators.metrics import frequently_bought_together


def _brute_force(lines, min_orders):
    baskets = {}
    for order_id, product_id in lines:
        if product_id is not None:
            baskets.setdefault(order_id, set()).add(product_id)
    support = Counter(p for items in baskets.values() for p in items)
    pairs = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            pairs[(a, b)] += 1
    return {
        (a, b, n, n / support[a], n / support[b])
        for (a, b), n in pairs.items()
        if n >= min_orders
    }


def _lines():
    lines = []
    # One oversized basket holding every product, repeated lines and a null product.
    lines += [("big", f"p{i:02d}") for i in range(40)]
    lines += [("big", "p00"), ("big", "p01"), ("big", None)]
    # Many small baskets over overlapping products.
    for k in range(60):
        lines += [(f"o{k}", f"p{k % 7:02d}"), (f"o{k}", f"p{(k * 3) % 11:02d}")]
        if k % 4 == 0:
            lines += [(f"o{k}", f"p{(k + 5) % 13:02d}"), (f"o{k}", None)]
    # A basket with one product only, and one with only nulls.
    lines += [("single", "p03"), ("empty", None)]
    return lines


@pytest.mark.parametrize("products_per_group", [1000, 3, 1])
def test_pairs_match_brute_force_for_any_group_size(spark, products_per_group):
    lines = _lines()
    fact = spark.createDataFrame(lines, "order_id string, product_id string")
    got = {
        (r.product_a, r.product_b, r.orders, r.confidence_ab, r.confidence_ba)
        for r in frequently_bought_together(
            fact, min_orders=3, products_per_group=products_per_group
        ).collect()
    }
    want = _brute_force(lines, 3)
    assert want
    assert got == want


def test_oversized_basket_is_split_into_groups(spark):
    fact = spark.createDataFrame(
        [("big", f"p{i}") for i in range(10)] + [("other", f"p{i}") for i in range(10)],
        "order_id string, product_id string",
    )
    out = frequently_bought_together(fact, min_orders=2, products_per_group=2)
    assert out.count() == 45
    assert {r.orders for r in out.collect()} == {2}
