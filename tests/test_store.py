"""The start-up load on text files written by hand."""

import os

from basketlab.plans.store import load_store

# Made-up rows for the test.
FILES = {
    "departments": "department_id,department,description,image_url,parent_id\n1,Dairy,,,\n",
    "aisles": "aisle_id,aisle\n1,milk\n",
    "products": 'product_id,product_name,aisle_id,department_id\n1,"Milk, 2 l",1,1\n2,"A ""big""\ncheese",1,1\n3,Lost,9,1\n',
    "enriched_products": "source_file,product_id,product_name,description,price,image_url\na.csv,1,Milk,,2.50,\n",
    "shoppers": "user_id,first_name,last_name,email_address,phone_number,street_address,city,postal_code,country,"
                "last_login,last_notifications_viewed_at,days_between_order_notifications,"
                "order_notifications_start_date_time,order_notifications_next_scheduled_time,last_notification_sent_at,"
                "pending_order_notification,order_notifications_via_email,metadata\n"
                "1,Ann,A,a@example.test,,,,,,,,7,,,,,,\n2,Bo,B,b@example.test,,,,,,,,400,,,,,,\n",
    "shop_orders": "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order,status,"
                   "tracking_number,shipping_carrier,tracking_url\n"
                   "10,1,prior,1,0,8,, Shipped ,,,\n10,1,prior,1,0,8,, Shipped ,,,\n11,1,prior,2,0,8,3.0,lost,,,\n"
                   "12,2,prior,1,0,8,,pending,,,\nx13,1,prior,3,0,8,,pending,,,\n",
    "order_times": "order_id,created_at\n10,2025-01-01T02:00:00+02:00\n11,\n13,2025-01-02 00:00:00\n",
    "order_lines": "order_id,product_id,add_to_cart_order,reordered,quantity,price,source_file\n"
                   "10,1,1,0,2,9.0,f\n10,2,2,0,,4.0,f\n10,3,3,0,1,1.0,f\n12,1,1,0,1,1.0,f\n",
    "status_log": "event_id,order_id,status,changed_at,arrived_at,note\n"
                  "1,10,shipped,2025-01-01T00:00:00Z,2025-01-01T00:00:00Z,\n"
                  "2,10,delivered,2025-01-02T00:00:00Z,2025-01-02T00:00:00Z,\n",
}


def test_store_load_keeps_good_rows_and_reasons(spark, scratch):
    for name, text in FILES.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(text)
    out = f"{scratch}/store"

    def state():
        rows = load_store(spark, scratch, out).selectExpr(
            "order_id", "user_id", "unix_seconds(created_at)", "status", "total_items", "total_price").collect()
        rejected = spark.read.parquet(f"{out}/quarantine").select("source", "reason").collect()
        lines = spark.read.parquet(f"{out}/lines/quarantine").select("order_id", "product_id", "reason").collect()
        counts = spark.read.parquet(f"{out}/order_time_counts").collect()
        return [sorted(map(tuple, x)) for x in (rows, rejected, lines, counts)]

    first = state()
    assert first == [
        [(10, 1, 1735689600, "delivered", 2, 9.0), (11, 1, None, "pending", 0, 0.0)],
        [("products", "unknown aisle"), ("shop_orders", "bad value: order_id"), ("shop_orders", "unknown user"),
         ("shoppers", "bad interval")],
        [(10, 3, "unknown product"), (12, 1, "unknown order")],
        [(1, 1)]]
    assert state() == first
    names = {r["product_name"] for r in spark.read.parquet(f"{out}/catalog").collect()}
    assert names == {"Milk, 2 l", 'A "big"\ncheese'}
