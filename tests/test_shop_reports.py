"""Cart suggestions and user upserts against small cases worked out by other means."""

import random
from fractions import Fraction

from basketlab.plans import carts


def _suggested(cart_lines, purchases, k):
    """Every candidate of every cart, one by one."""
    orders, contents, rows = {}, {}, []
    for order, product in purchases:
        orders.setdefault(product, set()).add(order)
    for cart, product in cart_lines:
        contents.setdefault(cart, set()).add(product)
    for cart, inside in contents.items():
        found = []
        for product in orders.keys() - inside:
            similar = [(-Fraction(len(orders[p] & orders[product]), len(orders[p] | orders[product])), p)
                       for p in inside if p in orders and orders[p] & orders[product]]
            if similar:
                share, because = min(similar)
                found.append((share, product, because))
        rows += [(cart, i + 1, product, float(-share), because)
                 for i, (share, product, because) in enumerate(sorted(found)[:k])]
    return sorted(rows)


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(5)
    purchases = sorted({(rng.randrange(60), min(rng.randrange(40), rng.randrange(40))) for _ in range(400)})
    cart_lines = sorted({(rng.randrange(12), rng.randrange(45)) for _ in range(60)}) + [(99, 1000)]
    for k in (3, 10):
        got = carts.suggest_for_carts(spark.createDataFrame(cart_lines, "cart_id long, product_id long"),
                                      spark.createDataFrame(purchases, "order_id long, product_id long"), k)
        assert sorted(map(tuple, got.collect())) == _suggested(cart_lines, purchases, k)


def test_no_carts_no_suggestions(spark):
    none = spark.createDataFrame([], "cart_id long, product_id long")
    purchases = spark.createDataFrame([(1, 1), (1, 2)], "order_id long, product_id long")
    assert carts.suggest_for_carts(none, purchases).count() == 0
