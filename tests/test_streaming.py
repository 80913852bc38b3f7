import os

import pytest

from marketlens import jobs
from marketlens.plans import cleaning, reports
from marketlens.plans.audit import AuditLog
from marketlens.sources.store import TableStore
from marketlens.streaming import jobs as streams
from marketlens.streaming.sources import read_table_stream
from tests.helpers import rows, unordered


def _arrivals(spark, src: str, name: str, folder: str, parts: int = 4) -> list[str]:
    """Split a table into arrival files; the last file repeats some early rows (late copies)."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    late = pieces[0].limit(20)
    pieces[-1] = pieces[-1].unionByName(late)
    paths = []
    for i, piece in enumerate(pieces):
        path = f"{folder}/part-{i}"
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _land(spark, paths: list[str], inbox: str, name: str):
    import glob
    import shutil
    os.makedirs(inbox, exist_ok=True)
    for p in paths:
        for f in glob.glob(f"{p}/*.parquet"):
            shutil.copy(f, f"{inbox}/{name}-{os.path.basename(p)}-{os.path.basename(f)}")


@pytest.fixture()
def scratch(spark):
    return jobs.new_store(spark, "stream-test").root


def test_sales_stream_survives_restart_and_late_copies(spark, sf001, scratch):
    parts = _arrivals(spark, sf001, "order_item", f"{scratch}/parts")
    inbox, store = f"{scratch}/inbox", TableStore(spark, f"{scratch}/out")
    _land(spark, parts[:2], inbox, "order_item")
    def stream():
        return read_table_stream(spark, inbox, "order_item", max_files_per_trigger=1)

    streams.sales_by_seller_stream(stream(), store, f"{scratch}/ck")
    _land(spark, parts[2:], inbox, "order_item")
    streams.sales_by_seller_stream(stream(), store, f"{scratch}/ck")
    # Running again with nothing new changes nothing.
    streams.sales_by_seller_stream(stream(), store, f"{scratch}/ck")
    expected = reports.sales_by_seller({"order_item": spark.read.parquet(f"{sf001}/order_item.parquet")})
    assert unordered(rows(store.read("sales_by_seller"))) == unordered(rows(expected))


def test_dedupe_stream_writes_each_distinct_row_once(spark, sf001, scratch):
    parts = _arrivals(spark, sf001, "shop_order", f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    _land(spark, parts[:3], inbox, "shop_order")
    def stream():
        return read_table_stream(spark, inbox, "shop_order", max_files_per_trigger=1)

    streams.dedupe_stream(stream(), f"{scratch}/sink", f"{scratch}/ck")
    _land(spark, parts[3:], inbox, "shop_order")
    streams.dedupe_stream(stream(), f"{scratch}/sink", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/sink")
    expected = spark.read.parquet(f"{sf001}/shop_order.parquet").distinct()
    assert unordered(rows(got)) == unordered(rows(expected))


def test_review_conflicts_and_delivery_streams_equal_batch(spark, sf001):
    got = jobs.review_conflicts_stream(spark, sf001)
    t = {"order_review": spark.read.parquet(f"{sf001}/order_review.parquet")}
    assert unordered(rows(got)) == unordered(rows(cleaning.duplicate_review_ids(t)))
    got = jobs.avg_delivery_days_by_state_stream(spark, sf001)
    assert unordered(rows(got)) == unordered(rows(jobs.avg_delivery_days_by_state(spark, sf001)))


def test_audit_stream_ids_stay_dense_across_restarts(spark, sf001, scratch):
    parts = _arrivals(spark, sf001, "shop_order", f"{scratch}/parts", parts=3)
    inbox = f"{scratch}/inbox"
    log = AuditLog(spark, f"{scratch}/audit_log.parquet")
    def stream():
        return read_table_stream(spark, inbox, "shop_order", max_files_per_trigger=1)

    _land(spark, parts[:1], inbox, "shop_order")
    streams.audit_stream(stream(), log, f"{scratch}/ck")
    _land(spark, parts[1:], inbox, "shop_order")
    streams.audit_stream(stream(), log, f"{scratch}/ck")
    got = log.read().collect()
    n = spark.read.parquet(f"{sf001}/shop_order.parquet").distinct().count()
    assert sorted(r.id for r in got) == list(range(1, n + 1))
    assert len({r.record_id for r in got}) == n


def test_replayed_micro_batch_changes_nothing(spark):
    store = jobs.new_store(spark, "merge-replay")
    merge = streams._merge_into(store, "totals", ["seller_id"])
    first = spark.createDataFrame([("s1", 10), ("s2", 5)], "seller_id string, total long")
    merge(first, 0)
    update = spark.createDataFrame([("s2", 7), ("s3", 1)], "seller_id string, total long")
    merge(update, 1)
    merge(update, 1)
    assert sorted(tuple(r) for r in store.read("totals").collect()) == [("s1", 10), ("s2", 7), ("s3", 1)]


def test_review_conflicts_append_only_what_changed(spark):
    store = jobs.new_store(spark, "conflicts")
    append = streams._append_changes(store, "c", lambda u: u.where("row_count > 1"))
    for batch, rows_ in enumerate([[("a", 2), ("b", 1)], [("b", 1)], [("a", 3), ("c", 2)], [("a", 3), ("c", 2)]]):
        append(spark.createDataFrame(rows_, "review_id string, row_count long"), min(batch, 2))  # the last is repeated
    assert store.read("c").where("batch_id = 0").count() == 1
    assert sorted(map(tuple, streams.latest(store, "c", ["review_id"]).collect())) == [("a", 3), ("c", 2)]
