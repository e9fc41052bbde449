"""Jobs that append to stored tables add nothing when they run again, and streams
forget nothing over long gaps. All rows are made up for the tests."""

import datetime as dt
import os

from basketlab.plans import carts, catalog, orders
from basketlab.streaming.status_stream import run_status_changes
from tables import write_tables

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_checkouts_are_appended_once(spark, scratch):
    def event(i, command, **more):
        return dict(event_id=i, cart_id=1, user_id=5, command=command, arrived_at=T0 + dt.timedelta(hours=i),
                    at=T0, **more)
    base = write_tables(spark, {
        "cart_events": [event(1, "add", product_id=7, quantity=2), event(2, "checkout"), event(3, "checkout")],
        "products": [dict(product_id=7, product_name="Pear", aisle_id=1, department_id=1)],
        "shoppers": [dict(user_id=5)]})
    for _ in range(2):
        assert carts.checkout_orders(spark, base, out_dir=scratch).count() == 1
        assert spark.read.parquet(f"{scratch}/new_orders").count() == 1
        assert [tuple(r) for r in spark.read.parquet(f"{scratch}/new_lines").collect()] == [(2, 7, 2)]
        assert [r["reason"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["empty cart"]


def test_enriched_products_are_appended_once(spark, scratch):
    base = write_tables(spark, {"products": [
        dict(product_id=i, product_name="Pear", aisle_id=1, department_id=1) for i in (1, 2)],
        "enriched_products": [dict(product_id=1, product_name="Pear", source_file="a")]})
    for _ in range(2):
        catalog.catalog_enrichment(spark, base, out_dir=scratch)
        assert [r["product_id"] for r in spark.read.parquet(f"{scratch}/appended").collect()] == [2]


def test_orders_of_unknown_users_are_counted(spark, scratch):
    base = write_tables(spark, {
        "shop_orders": [dict(order_id=i, user_id=u, eval_set="prior", order_number=1, status=" Shipped ",
                             created_at="2024-05-01T10:00:00+02:00") for i, u in ((1, 5), (2, 6), (3, 6))],
        "shoppers": [dict(user_id=5, first_name="Ann", last_name="Lee", city="Ulm")]})
    row = orders.load_orders(spark, base, out_dir=scratch).first()
    assert (row["order_id"], row["status"], row["delivery_name"], row["city"]) == (1, "shipped", "Ann Lee", "Ulm")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine_counts").collect()] == [("unknown user", 2)]


def test_status_stream_remembers_idle_orders_and_sent_events(spark, scratch):
    def event(i, status, days):
        at = T0 + dt.timedelta(days=days)
        return dict(event_id=i, order_id=order, status=status, changed_at=at, arrived_at=at)
    order = 9
    days = [[event(1, "pending", 0)], [event(2, "pending", 120), event(3, "shipped", 121)],
            [event(3, "shipped", 121)], [event(4, "shipped", 300), event(5, "delivered", 301)]]
    source = f"{scratch}/in"
    os.makedirs(source)
    for n, log in enumerate(days):
        os.rename(f"{write_tables(spark, {'status_log': log})}/status_log.parquet", f"{source}/status_log-{n}.parquet")
        got = run_status_changes(spark, source, f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted((r["event_id"], r["old_status"], r["late"]) for r in got.collect()) == [
        (1, None, False), (3, "pending", False), (5, "shipped", False)]
