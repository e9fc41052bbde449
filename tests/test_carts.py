"""The set-wise cart replay against a sequential replay, one event at a time."""

import pyarrow.parquet as pq
import pytest

from basketlab.operators import base as B
from basketlab.plans import carts
from basketlab.sources.tables import Tables
from brute_carts import replay
from compare import _norm, diff, spark_rows
from paths import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_and_checkouts_match_sequential_replay(spark, scratch, folder):
    base = f"{data_root()}/{folder}"
    ev = pq.read_table(f"{base}/cart_events.parquet").to_pandas()
    known = set(pq.read_table(f"{base}/products.parquet").column("product_id").to_pylist())
    shoppers = set(pq.read_table(f"{base}/shoppers.parquet").column("user_id").to_pylist())
    so = pq.read_table(f"{base}/shop_orders.parquet").to_pandas()
    max_order = so.groupby("user_id")["order_number"].max().to_dict()
    final, checkouts = replay(ev, known, shoppers, max_order)
    def norm(rs):
        return [tuple(_norm(v) for v in r) for r in rs]

    assert diff(spark_rows(carts.cart_fold(spark, base)), norm(final)) is None
    got = carts.checkout_orders(spark, base, out_dir=scratch)
    assert diff(spark_rows(got), norm(checkouts)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_match_sequential_replay(spark, folder):
    base = f"{data_root()}/{folder}"
    t = Tables(spark, base)
    prices = {r["product_id"]: r["price"] or 0 for r in B.chosen_enriched(t.enriched_products).collect()}
    visits: dict = {}

    def watch(event, before, after):
        own = visits.setdefault(event.cart_id, [])
        worth, left = (float(sum(prices.get(p, 0) * q for p, q in cart.items())) for cart in (before, after))
        if after and not before:
            own.append([event.cart_id, len(own) + 1, event.user_id, event.at, None, "open", 0, 0.0, 0.0])
        if after:
            own[-1][6:] = [len(after), left, max(own[-1][8], left)]
        elif before:
            own[-1][4:8] = [event.at, "ordered" if event.cmd == "checkout" else "emptied", len(before), worth]

    known = set(pq.read_table(f"{base}/products.parquet").column("product_id").to_pylist())
    replay(pq.read_table(f"{base}/cart_events.parquet").to_pandas(), known, set(), {}, watch)
    want = [tuple(_norm(v) for v in row) for own in visits.values() for row in own]
    assert {row[5] for row in want} == {"ordered", "emptied", "open"}
    assert diff(spark_rows(carts.cart_outcomes(spark, base)), want) is None
