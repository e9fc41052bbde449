"""Erased shoppers leave no rows behind, and all other rows stay as they are."""

from basketlab.plans.erasure import ORDER_TABLES, USER_TABLES, erase_shoppers
from basketlab.sources.tables import Tables
from compare import diff, spark_rows
from tables import write_tables


def test_erasure_takes_orders_with_their_lines(spark, scratch):
    # Made-up rows for the test; order 9 is unknown, one line is listed twice.
    lines = [dict(order_id=o, product_id=5) for o in (1, 2, 2, 9, None)]
    folder = write_tables(spark, {
        "shoppers": [dict(user_id=u) for u in (1, 1, 2, None)],
        "shop_orders": [dict(order_id=1, user_id=1), dict(order_id=1, user_id=1), dict(order_id=2, user_id=2)],
        "order_lines": lines, "status_log": [dict(event_id=1, order_id=1), dict(event_id=2, order_id=9)],
        "basket_feedback": [dict(feedback_id=1, user_id=3)]})
    asked = spark.createDataFrame([(1,), (1,), (3,), (77,), (None,)], "user_id long")
    old = Tables(spark, folder)
    got = {r["table_name"]: (r["removed"], r["kept"]) for r in erase_shoppers(old, asked, scratch).collect()}
    assert got == {"shoppers": (2, 2), "shop_orders": (2, 1), "cart_events": (0, 0), "basket_predictions": (0, 0),
                   "basket_feedback": (1, 0), "order_lines": (1, 4), "status_log": (1, 1)}
    new = Tables(spark, scratch)
    assert diff(spark_rows(new.order_lines), spark_rows(old.order_lines.where("order_id is null or order_id > 1"))) is None
    again = erase_shoppers(new, asked, f"{scratch}/again").collect()
    assert len(again) == len(USER_TABLES + ORDER_TABLES) and all(r["removed"] == 0 for r in again)
