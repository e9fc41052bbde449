"""Streams over arrival-ordered batches, stopped and restarted from their
checkpoint, give the same rows as the batch jobs over the whole table."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from basketlab.plans import carts, status, streams
from basketlab.sources.tables import Tables
from basketlab.streaming import status_stream
from basketlab.streaming.notifications import unread_lists
from compare import diff, spark_rows
from paths import data_root


def _split(table: str, base: str, folder: str, parts: int) -> list[str]:
    """Write the table as ``parts`` arrival-ordered files with increasing mtimes."""
    t = pq.read_table(f"{base}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("arrived_at", "ascending"), ("event_id", "ascending")]))
    n = t.num_rows
    names = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        name = f"{folder}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(lo, hi - lo), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def _hide(names):
    for n in names:
        os.rename(n, n + ".later")


def _show(names):
    for n in names:
        os.rename(n + ".later", n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_stream_restart_matches_batch(spark, scratch, folder):
    base = f"{data_root()}/{folder}"
    src = f"{scratch}/in"
    os.makedirs(src)
    names = _split("status_log", base, src, 6)
    _hide(names[3:])
    out = f"{scratch}/out"
    status_stream.run_status_changes(spark, src, f"{out}/changes", f"{out}/_checkpoint", 1)
    _show(names[3:])
    got = streams.status_change_stream(spark, src, out_dir=out, files_per_batch=1)
    want = status_stream.status_changes_batch(Tables(spark, base).status_log)
    assert diff(spark_rows(got), spark_rows(want)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_stream_restart_matches_fold(spark, scratch, folder):
    base = f"{data_root()}/{folder}"
    src = f"{scratch}/in"
    os.makedirs(src)
    names = _split("cart_events", base, src, 5)
    _hide(names[2:])
    out = f"{scratch}/out"
    products = Tables(spark, base).products
    from basketlab.streaming import cart_stream
    cart_stream.run_cart_state(spark, src, products, f"{out}/contents", f"{out}/_checkpoint", 1)
    _show(names[2:])
    got = cart_stream.run_cart_state(spark, src, products, f"{out}/contents", f"{out}/_checkpoint", 1)
    want = carts.cart_fold(spark, base)
    assert diff(spark_rows(got), spark_rows(want)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_notification_stream_matches_batch(spark, scratch, folder):
    """Events that come before their order, view marks that come late, and a restart."""
    base, src, out = f"{data_root()}/{folder}", f"{scratch}/in", f"{scratch}/out"
    os.makedirs(src)
    names = _split("status_log", base, src, 3)
    for table in ("shop_orders", "shoppers"):
        t = pq.read_table(f"{base}/{table}.parquet")
        for i, at in enumerate((0, t.num_rows // 2)):
            names.append(f"{src}/{table}-{i}.parquet")
            pq.write_table(t.slice(at, t.num_rows // 2 + 1 if i else t.num_rows // 2), names[-1])
    _hide(names[2::2])
    streams.notification_stream(spark, src, out, 1)
    _show(names[2::2])
    got = streams.notification_stream(spark, src, out, 1)
    want = status.status_notifications(spark, base)
    assert diff(spark_rows(got.select(*want.columns)), spark_rows(want)) is None


def test_notifications_keep_python_state_for_shoppers_only(spark, sf001):
    """State functions called for every order would take most of the time; orders are joined instead."""
    tables = [status_stream.read_stream(spark, sf001, t) for t in ("status_log", "shop_orders", "shoppers")]
    plan = unread_lists(*tables)._jdf.queryExecution().analyzed().toString()
    assert sum("TransformWithState" in line for line in plan.splitlines()) == 1


def test_late_resent_and_repeated_events(spark, scratch):
    from basketlab.streaming.status_stream import run_status_changes
    from tables import write_tables
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def at(h):
        return t0 + dt.timedelta(hours=h)
    log = [dict(event_id=1, order_id=7, status="pending", changed_at=at(1), arrived_at=at(1)),
           dict(event_id=2, order_id=7, status=" SHIPPED", changed_at=at(3), arrived_at=at(3)),
           dict(event_id=2, order_id=7, status=" SHIPPED", changed_at=at(3), arrived_at=at(3)),
           dict(event_id=3, order_id=7, status="processing", changed_at=at(2), arrived_at=at(4)),
           dict(event_id=4, order_id=7, status="shipped", changed_at=at(5), arrived_at=at(5)),
           dict(event_id=5, order_id=7, status="delivered", changed_at=at(6), arrived_at=at(6)),
           dict(event_id=6, order_id=7, status="lost", changed_at=at(7), arrived_at=at(7))]
    folder = write_tables(spark, {"status_log": log})
    got = run_status_changes(spark, folder, f"{scratch}/out", f"{scratch}/ck")
    rows = sorted((r["event_id"], r["old_status"], r["new_status"], r["late"]) for r in got.collect())
    assert rows == [(1, None, "pending", False), (2, "pending", "shipped", False),
                    (3, None, "processing", True), (5, "shipped", "delivered", False)]


def test_cart_demand_in_batches_matches_one_batch(spark, scratch, sf001):
    """Late events, and an event sent again in another batch, count in their own hour, once."""
    src = f"{scratch}/in"
    os.makedirs(src)
    names = _split("cart_events", sf001, src, 4)
    _hide(names[2:])
    streams.cart_demand_stream(spark, src, _with_products(sf001, src, scratch), 1)
    _show(names[2:])
    got = streams.cart_demand_stream(spark, src, scratch, 1)
    assert diff(spark_rows(got), spark_rows(streams.cart_demand_stream(spark, sf001))) is None


def _with_products(base, src, out):
    pq.write_table(pq.read_table(f"{base}/products.parquet"), f"{src}/products.parquet")
    return out


def test_batch_run_again_counts_once(spark, scratch):
    """A batch that failed before, during or after its swap leaves the table as if it had run once."""
    from basketlab.streaming.upserts import update_partitions
    table = f"{scratch}/t"

    def add(stored, changes):
        return stored.unionByName(changes).groupBy("id", "part").sum("n").withColumnRenamed("sum(n)", "n")

    def batch(*rows):
        return spark.createDataFrame(rows, "id long, n long, part int")

    def rows():
        return {(r.id, r.n) for r in spark.read.parquet(table).collect()}

    update_partitions(table, "part", 0, batch((1, 5, 1), (2, 6, 2)), add)
    untouched = {f: os.stat(f"{table}/part=2/{f}").st_mtime_ns for f in os.listdir(f"{table}/part=2")}
    for _ in range(3):
        update_partitions(table, "part", 1, batch((1, 10, 1), (3, 1, 1)), add)
        assert rows() == {(1, 15), (2, 6), (3, 1)}
    os.rename(f"{table}/part=1", f"{scratch}/lost")  # stopped between removing the old partition and the new one
    update_partitions(table, "part", 1, batch((1, 10, 1), (3, 1, 1)), add)
    assert rows() == {(1, 15), (2, 6), (3, 1)}
    assert untouched == {f: os.stat(f"{table}/part=2/{f}").st_mtime_ns for f in os.listdir(f"{table}/part=2")}
