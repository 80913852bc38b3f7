from marketlens import jobs
from marketlens.sources.store import TableStore
from tests.helpers import frame


def test_incomplete_stage_restores_the_backup(spark):
    store = jobs.new_store(spark, "store-restore")
    store.write("seller", frame(spark, "seller", [dict(seller_id="s1", seller_zip_code_prefix="01000")]))
    # A made-up failed swap: the live table was moved aside and the staged copy never completed.
    store._rename(store.path("seller"), store._backup("seller"))
    store._fs.mkdirs(store._Path(store._staging("seller")))
    fresh = TableStore(spark, store.root)
    assert fresh.exists("seller")
    assert [(r.seller_id, r.seller_zip_code_prefix) for r in fresh.read("seller").collect()] == [("s1", "01000")]


def test_refused_stage_leaves_the_live_table(spark):
    store = jobs.new_store(spark, "store-refuse")
    store.write("seller", frame(spark, "seller", [dict(seller_id="s1")]))
    store.stage("seller", frame(spark, "seller", [dict(seller_id="s2")]))
    again = TableStore(spark, store.root)
    assert [r.seller_id for r in again.read("seller").collect()] == ["s1"]
    assert again.names() == ["seller"]
