"""States of orders across extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import history
from tests.helpers import frame, rows, ts, unordered

DAYS = [dt.date(2020, m, 1) for m in (1, 2, 3, 4, 5)]
#: Status per extract, made up for the test; "-" is an order that the extract lacks.
SEEN = {"a": "ccddd", "b": "c-c--", "c": "---nn", "d": "xxxx-"}


def extracts(spark, days=DAYS):
    parts = [dict(order_id=o, customer_id="k", order_status=s[DAYS.index(d)], order_purchase_timestamp=ts("2019-12-01 10:00"))
             | {"day": d} for d in days for o, s in SEEN.items() if s[DAYS.index(d)] != "-"]
    out = None
    for d in days:
        one = frame(spark, "shop_order", [p for p in parts if p["day"] == d]).withColumn(history.AT, F.lit(d))
        out = one if out is None else out.unionByName(one)
    return out.unionByName(out.limit(1))


@pytest.mark.parametrize("loads", [[DAYS], [DAYS[:1], DAYS[1:3], DAYS[1:3], DAYS[3:]]])
def test_history_by_hand(spark, loads):
    store = jobs.new_store(spark, "history")
    for days in loads:
        history.add_extracts(store, extracts(spark, days), days)
    got = history.history(store)
    d = dict(enumerate(DAYS))
    expected = [("a", "c", d[0], d[2]), ("a", "d", d[2], None), ("b", "c", d[0], d[1]), ("b", "c", d[2], d[3]),
                ("c", "n", d[3], None), ("d", "x", d[0], d[4])]
    assert unordered(rows(got.select("order_id", "order_status", "valid_from", "valid_to"))) == unordered(expected)
    for day in DAYS:
        shown = extracts(spark, [day]).drop(history.AT).distinct()
        assert unordered(rows(history.as_known_on(store, day + dt.timedelta(days=3)))) == unordered(rows(shown))
    with pytest.raises(ValueError):
        history.add_extracts(store, extracts(spark, DAYS[:1]), ["2019-12-15"])


def test_an_empty_extract_ends_every_state_and_a_stopped_load_changes_nothing(spark, monkeypatch):
    store = jobs.new_store(spark, "history-stop")
    history.add_extracts(store, extracts(spark, DAYS[:1]), DAYS[:1])
    with monkeypatch.context() as m:
        m.setattr(type(store), "swap_all", lambda self, names: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            history.add_extracts(store, extracts(spark, DAYS[:1]).where("false"), DAYS[1:2])
    assert history.history(store).where("valid_to IS NULL").count() == 3
    history.add_extracts(store, extracts(spark, DAYS[:1]).where("false"), DAYS[1:2])
    assert history.as_known_on(store, DAYS[1]).isEmpty() and history.as_known_on(store, DAYS[0]).count() == 3


def test_many_extracts_meet_in_one_row_per_state(spark):
    calendar = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(130)]
    shown = [*range(2, 64), *range(65, 130)]
    rows_ = spark.createDataFrame([(("a",), p, None) for p in shown] + [(("b",), 1, dt.date(2019, 5, 1)), (("b",), 130, None)],
                                  "state struct<order_id: string>, place int, since date")
    got = history.states_in(rows_, calendar)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert unordered(rows(got)) == unordered([
        ("a", calendar[1], calendar[63]), ("a", calendar[64], calendar[129]), ("b", dt.date(2019, 5, 1), calendar[1]), ("b", calendar[129], None)])
