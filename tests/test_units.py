"""Hand-computed cases on small tables built by the tests (all rows are made up)."""

import datetime as dt
import math
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlab.functions import columns as C
from basketlab.operators import features as FT
from basketlab.plans import carts, catalog, features, orders, quality, status
from basketlab.sources.tables import Tables
from tables import write_tables

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def day(n, hours=0):
    return T0 + dt.timedelta(days=n, hours=hours)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ------------------------------------------------------------------ metrics


# ----------------------------------------------------------------- features

def _orders(**kw):
    base = dict(eval_set="prior", order_dow=0, order_hour_of_day=10, days_since_prior_order=None,
                created_at="2024-01-01 00:00:00", status="pending")
    base.update(kw)
    return base


def test_mode_ties_and_std(spark):
    o = [_orders(order_id=i, user_id=1, order_number=i, order_dow=d, days_since_prior_order=g)
         for i, (d, g) in enumerate([(3, None), (2, 5.0), (3, None), (2, None)], start=1)]
    folder = write_tables(spark, {"shop_orders": o})
    r = features.user_features(spark, folder).collect()[0]
    assert r["user_favorite_dow"] == 2
    assert r["user_std_days_between_orders"] is None
    t = features.user_temporal_features(spark, folder).collect()[0]
    assert t["user_std_days_between"] == 0.0 and t["user_shopping_regularity"] == 1.0


def test_reorder_count_variants(spark):
    o = [_orders(order_id=i, user_id=1, order_number=i) for i in (1, 2, 3)]
    lines = [dict(order_id=i, product_id=9, add_to_cart_order=1, reordered=r, quantity=1, price=1.0,
                  source_file="order_products__prior.csv") for i, r in zip((1, 2, 3), (0, 1, 1))]
    folder = write_tables(spark, {"shop_orders": o, "order_lines": lines})
    assert features.up_features_vectorised(spark, folder).collect()[0]["up_reorder_count"] is True
    assert features.up_features_chunked(spark, folder).collect()[0]["up_reorder_count"] == 2
    assert features.up_features_serving(spark, folder).collect()[0]["up_reorder_count"] == 3


def test_timeline_offsets(spark):
    o = [_orders(order_id=i, user_id=1, order_number=i, days_since_prior_order=g)
         for i, g in zip((1, 2, 3), (None, 5.0, 7.0))]
    folder = write_tables(spark, {"shop_orders": o})
    got = rows(orders.order_timeline(spark, folder), "order_id", "order_date")
    assert [d for _, d in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 6)]


def test_threshold_is_strict_and_ties_go_low(spark):
    scores = spark.createDataFrame([(1, 1, 0.16), (1, 2, 0.5)], "user_id long, product_id long, probability double")
    m = FT.meta_features(scores).collect()[0]
    assert m["thres0_min"] == 0.5 and m["thres0_mean"] == 0.5
    truth = spark.createDataFrame([(1, 2)], "user_id long, product_id long")
    f1s = FT.f1_per_user(scores, truth)
    best = FT.best_threshold(f1s, scores.select("user_id").distinct()).collect()[0]
    assert best["best_index"] == 0 and best["best_f1"] == 1.0


# ---------------------------------------------------------------- reminders

@pytest.mark.parametrize("now_day,expected_day", [(0, 7), (6, 7), (7, 14), (20, 21)])
def test_catch_up(spark, now_day, expected_day):
    df = spark.createDataFrame([(day(0), day(now_day))], "nxt timestamp, now timestamp")
    got = df.select(C.catch_up("nxt", "now", F.lit(7)).alias("x")).collect()[0]["x"]
    assert got.replace(tzinfo=None) == day(expected_day).replace(tzinfo=None)


# -------------------------------------------------------------------- status

def test_transitions_and_unsorted_input(spark):
    log = [dict(event_id=e, order_id=1, status=s, changed_at=day(d), arrived_at=day(d))
           for e, s, d in [(3, "shipped", 3), (1, "pending", 1), (2, "processing", 2)]]
    folder = write_tables(spark, {"status_log": log, "shop_orders": [_orders(order_id=1, user_id=1, order_number=1)]})
    got = rows(status.load_status_history(spark, folder), "event_id", "old_status", "new_status")
    assert got == [(1, None, "pending"), (2, "pending", "processing"), (3, "processing", "shipped")]


def test_notifications_strictly_after_view_latest_ties_kept(spark):
    shoppers = [dict(user_id=1, first_name="Ann", last_name="Example", email_address="a@example.test",
                     last_notifications_viewed_at=day(2), pending_order_notification=False,
                     order_notifications_via_email=False)]
    o = [_orders(order_id=i, user_id=1, order_number=i) for i in (1, 2, 3)]
    log = [dict(event_id=1, order_id=1, status="pending", changed_at=day(2), arrived_at=day(2)),
           dict(event_id=2, order_id=2, status="pending", changed_at=day(3), arrived_at=day(3)),
           dict(event_id=3, order_id=2, status="shipped", changed_at=day(4), arrived_at=day(4)),
           dict(event_id=4, order_id=3, status="pending", changed_at=day(5), arrived_at=day(5)),
           dict(event_id=5, order_id=3, status="failed", changed_at=day(5), arrived_at=day(6))]
    folder = write_tables(spark, {"shoppers": shoppers, "shop_orders": o, "status_log": log})
    got = [r[0] for r in rows(status.status_notifications(spark, folder), "event_id")]
    assert got == [3, 4, 5]
    assert status.unread_count(spark, folder).collect()[0]["unread"] == 3


# --------------------------------------------------------------------- carts

def _cmd(e, command, product=None, q=None, t=None, lines=None):
    return dict(event_id=e, cart_id=1, user_id=1, command=command, product_id=product, quantity=q,
                lines=lines, at=day(t or e), arrived_at=day(t or e))


@pytest.mark.parametrize("events,expected", [
    ([_cmd(1, "add", 5, 2), _cmd(2, "add", 5, 3)], [(5, 5)]),
    ([_cmd(1, "add", 5, 2), _cmd(2, " SET ", 5, 1)], [(5, 1)]),
    ([_cmd(1, "add", 5, 2), _cmd(2, "set", 5, 0)], []),
    ([_cmd(1, "add", 5, 2), _cmd(2, "clear"), _cmd(3, "add", 5, 4)], [(5, 4)]),
    ([_cmd(1, "add", 5, 2), _cmd(2, "undo", 5, 9), _cmd(3, "add", 77, 1), _cmd(4, "add", 5, 0)], [(5, 2)]),
    ([_cmd(1, "replace", lines=[{"product_id": 5, "quantity": 1}, {"product_id": 5, "quantity": 2},
                                {"product_id": 6, "quantity": 0}]), _cmd(2, "add", 6, 1)], [(5, 3), (6, 1)]),
    ([_cmd(1, "add", 5, 2), _cmd(1, "add", 5, 2)], [(5, 2)]),
])
def test_cart_fold_rules(spark, events, expected):
    products = [dict(product_id=p, product_name=f"P{p}", aisle_id=1, department_id=1) for p in (5, 6)]
    folder = write_tables(spark, {"cart_events": events, "products": products})
    assert rows(carts.cart_fold(spark, folder), "product_id", "quantity") == expected


def test_checkout_fee_boundary(spark):
    lines = spark.createDataFrame([(1, 1, 50.0), (2, 1, 50.01)], "cart_id long, quantity int, price double")
    fees = {(r["cart_id"], r["rule"]): r["fee"] for r in carts.totals(lines).collect()}
    assert fees[(1, "checkout")] == 5.99 and fees[(2, "checkout")] == 0.0
    assert fees[(1, "order")] == 7.99 and fees[(1, "cart")] == 0.0


# ------------------------------------------------------------------ catalog

def _catalog_tables(spark):
    products = [dict(product_id=1, product_name="Organic Milk", aisle_id=1, department_id=1),
                dict(product_id=2, product_name="Mink Oil", aisle_id=1, department_id=2),
                dict(product_id=3, product_name="Plain Bread", aisle_id=1, department_id=2),
                dict(product_id=4, product_name="Unpriced Thing", aisle_id=1, department_id=1)]
    enriched = [dict(source_file="enriched_products_dept1.csv", product_id=1, product_name="x",
                     price=Decimal("3.00")),
                dict(source_file="enriched_products_dept2.csv", product_id=2, product_name="x",
                     price=Decimal("12.50")),
                dict(source_file="enriched_products_dept2.csv", product_id=3, product_name="x",
                     price=Decimal("0"))]
    return write_tables(spark, {"products": products, "enriched_products": enriched,
                                "aisles": [dict(aisle_id=1, aisle="a")],
                                "departments": [dict(department_id=1, department="Dairy"),
                                                dict(department_id=2, department="Bakery")]})


def test_price_ranges_and_unpriced(spark):
    folder = _catalog_tables(spark)
    got = {r["range_name"]: r["products"] for r in catalog.catalog_price_range(spark, folder).collect()}
    assert got == {"min0_max300": 2, "min10_max15": 1, "min20": 0, "max3": 1, "none": 4}


def test_search_wildcards_and_case(spark):
    folder = _catalog_tables(spark)
    cat = catalog._catalog(Tables(spark, folder))
    assert [r[0] for r in rows(catalog.filter_catalog(cat, search="ORG"), "product_id")] == [1]
    assert [r[0] for r in rows(catalog.filter_catalog(cat, search="Mi_k"), "product_id")] == [1, 2]
    with pytest.raises(ValueError):
        catalog.filter_catalog(cat, search=" a ")
    assert rows(catalog.filter_catalog(cat, categories=["bakery"]), "product_id") == []
    assert len(rows(catalog.filter_catalog(cat, categories_ci=["bakery"]), "product_id")) == 2


# ------------------------------------------------------------------- quality

@pytest.mark.parametrize("stored,reload", [(89, True), (90, False)])
def test_reload_gate_threshold(spark, stored, reload):
    o = [_orders(order_id=i, user_id=1 if i <= stored else 2, order_number=i) for i in range(1, 101)]
    shoppers = [dict(user_id=1, first_name="A", last_name="B", email_address="a@example.test",
                     pending_order_notification=False, order_notifications_via_email=False)]
    folder = write_tables(spark, {"shop_orders": o, "shoppers": shoppers})
    got = {r["table_name"]: r["reload"] for r in quality.reload_gate(spark, folder).collect()}
    assert got["shop_orders"] is reload
    assert got["status_log"] is False


# ----------------------------------------------------------------- columns

def test_uuid5_matches_python(spark):
    ids = [1, 7, 123, 201520, 400000]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = [r[0] for r in df.select(C.uuid5_of_id("id")).collect()]
    ns = uuid.UUID(C.USER_NAMESPACE)
    assert got == [str(uuid.uuid5(ns, str(i))) for i in ids]


def test_created_at_formats(spark):
    df = spark.createDataFrame([("2024-01-07T16:25:04+02:00",), ("2024-12-17T13:21:37Z",),
                                ("2024-11-29 13:38:00.000000",), ("2024-07-07 19:16:46",), ("",),
                                (None,), ("garbage",)], "s string")
    got = [r[0] for r in df.select(C.parse_created_at("s")).collect()]
    assert [g.replace(tzinfo=None) if g else None for g in got] == [
        dt.datetime(2024, 1, 7, 14, 25, 4), dt.datetime(2024, 12, 17, 13, 21, 37),
        dt.datetime(2024, 11, 29, 13, 38), dt.datetime(2024, 7, 7, 19, 16, 46), None, None, None]


def test_clean_names_and_bands(spark):
    df = spark.createDataFrame([("  Smoked Salmon - 4 oz® ",), ("Yoghurt™ - Plain",), ("Bread",)], "n string")
    low, high = C.price_band("n")
    got = df.select(C.clean_product_name("n"), low, high).collect()
    assert [tuple(r) for r in got] == [("Smoked Salmon 4 oz", 10.0, 15.0), ("Yoghurt Plain", 4.0, 6.0),
                                       ("Bread", 2.0, 8.0)]


def test_status_normalisation(spark):
    df = spark.createDataFrame([(" Shipped ",), ("RETURN_REQUESTED",), ("in_transit",), (None,),
                                (" pending\t",)], "s string")
    assert [r[0] for r in df.select(C.status_or_pending("s")).collect()] == [
        "shipped", "return_requested", "pending", "pending", "pending"]


def test_reload_decision_over_several_files(spark):
    part_a = spark.range(60).select(F.col("id").alias("x"))
    part_b = spark.range(40).select(F.col("id").alias("x"))
    stored_89, stored_90 = spark.range(89), spark.range(90)
    r89 = quality.reload_decision("t", [part_a, part_b], stored_89).collect()[0]
    r90 = quality.reload_decision("t", [part_a, part_b], stored_90).collect()[0]
    assert (r89["source_rows"], r89["reload"]) == (100, True)
    assert r90["reload"] is False
    empty = quality.reload_decision("t", [part_a.limit(0)], stored_89).collect()[0]
    assert empty["source_rows"] == 0 and empty["reload"] is False
