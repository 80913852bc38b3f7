"""Reports refreshed from changed orders equal reports worked out afresh."""

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import refresh, reports
from tests.helpers import frame, hand_tables, rows, ts, unordered


def test_refresh_by_hand(spark, monkeypatch):
    t = hand_tables(spark)
    old = t["shop_order"].where("order_id <> 'o2'")
    # o1 is gone, o2 new, o3 delivered a day earlier, and o4 given to an unknown account.
    new = (t["shop_order"].where("order_id <> 'o1'")
           .withColumn("order_delivered_customer_date", F.when(F.col("order_id") == "o3", F.lit(ts("2020-02-12 09:00")).cast("timestamp_ntz"))
                       .otherwise(F.col("order_delivered_customer_date")))
           .withColumn("customer_id", F.when(F.col("order_id") == "o4", "nobody").otherwise(F.col("customer_id"))))
    store = jobs.new_store(spark, "refresh")
    refresh.store_reports(store, old, t)
    before = {(r.report, r.line_key): r.value for r in refresh.stored_reports(store).collect()}
    with monkeypatch.context() as m:
        m.setattr(type(store), "swap_all", lambda self, names: (_ for _ in ()).throw(OSError("stopped")))
        try:
            refresh.refresh_reports(store, old, new, t, 1)
        except OSError:
            pass
    first = unordered(rows(refresh.refresh_reports(store, old, new, t, 1)))
    assert unordered(rows(refresh.refresh_reports(store, old, new, t, 1))) == first  # repeated: nothing is counted twice

    fresh = jobs.new_store(spark, "afresh")
    refresh.store_reports(fresh, new, t)
    after = {(r.report, r.line_key): r.value for r in refresh.stored_reports(fresh).collect()}
    assert {(r.report, r.line_key): r.value for r in refresh.stored_reports(store).collect()} == after
    assert first == unordered([(*k, before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)])
    assert refresh.refresh_reports(store, new, new, t, 2).isEmpty()
    empty = frame(spark, "shop_order", [])
    assert {r.new_value for r in refresh.refresh_reports(store, new, empty, t, 3).collect()} == {None}
    assert refresh.stored_reports(store).isEmpty()


def test_stored_means_equal_the_report(spark, sf001):
    t = jobs.load_tables(spark, sf001, ["shop_order", "shop_customer", "order_item", "order_payment"])
    store = jobs.new_store(spark, "stored-reports")
    refresh.store_reports(store, t["shop_order"], t)
    stored = refresh.stored_reports(store)
    days = stored.where("report = 'delivery_days_by_state'").drop("report")
    assert unordered(rows(days)) == unordered(rows(reports.avg_delivery_days_by_state(t)))


def test_orders_meet_their_buyers_once(spark):
    t = hand_tables(spark)
    parts = refresh.report_parts(jobs.new_store(spark, "parts"), t["shop_order"].withColumn("sign", F.lit(1)), t)
    assert "customer_id#" not in parts._jdf.queryExecution().executedPlan().toString()
    assert {r.report for r in parts.collect()} == {"sales_by_seller", "spending_by_person", "delivery_days_by_state"}
