"""Every state that orders had across extracts, so they can be seen as they were known on any date.

A state is valid from the first extract that shows it to the next one that does
not.  The current states are kept apart from past ones, which never change: an
extract is compared with the former only, and adds to the latter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import as_date
from marketlens.sources.store import TableStore

#: The extract a row comes from.
AT = "extract_date"
CURRENT, LOADED = "order_states", "order_extracts"


def _loads(store: TableStore) -> list[tuple[dt.date, str]]:
    """The dates of the extracts added so far, and the folder that each one's past states went to."""
    if not store.exists(LOADED):
        return []
    return [tuple(r) for r in store.read(LOADED).orderBy(AT).collect()]


def states_in(rows: DataFrame, calendar: Sequence[dt.date]) -> DataFrame:
    """The states in ``rows(state, place, since)`` with their dates; places count the days of ``calendar`` from 1.

    A set bit tells that an extract shows a state.  So the rows of a state melt into
    one before they are shuffled, and its runs of successive extracts can be read
    from that row alone.
    """
    place, size = F.col("place"), len(calendar)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63))
    words = [F.bit_or(F.when(F.shiftright(place, 6) == w, bit)).alias(f"seen_{w}") for w in range(size // 64 + 1)]
    seen = F.array(*[F.coalesce(F.col(f"seen_{w}"), F.lit(0).cast("long")) for w in range(len(words))])

    def shown(at: Column) -> Column:
        return F.coalesce(F.getbit(F.get("seen", F.shiftright(at, 6)), at.bitwiseAND(63)), F.lit(0)) == 1

    def day(at: Column) -> Column:
        return F.get(F.array(*[F.lit(d) for d in calendar]), at - 1)

    places = F.sequence(F.lit(1), F.lit(size))
    runs = F.arrays_zip(F.filter(places, lambda p: shown(p) & ~shown(p - 1)).alias("first"),
                        F.filter(places, lambda p: shown(p) & ~shown(p + 1)).alias("last"))
    return rows.groupBy("state").agg(*words, F.min("since").alias("since")).select("state", "since", seen.alias("seen")).select(
        "state", "since", F.explode(runs).alias("run")).select(
        "state.*", F.when(F.col("run.first") == 1, F.col("since")).otherwise(day(F.col("run.first"))).alias("valid_from"),
        day(F.col("run.last") + 1).alias("valid_to"))


def add_extracts(store: TableStore, extracts: DataFrame, dates: Sequence[dt.date | str], key: str = "order_id") -> None:
    """Add one or more full extracts, told apart by their ``extract_date``, to the history in ``store``.

    ``dates`` names them all, since an extract may be empty.  Those added before are
    left out, so adding one twice changes nothing; a new one must be later than all
    before it.  Each extract holds a key once, and repeated equal rows count once.

    Past states go to a new folder.  They count once the list of extracts names it,
    and that list is replaced together with the current states, so a load that stops
    leaves the history as it was.
    """
    loads = _loads(store)
    new = sorted({as_date(d) for d in dates} - {d for d, _ in loads})
    if not new:
        return
    if loads and new[0] < loads[-1][0]:
        raise ValueError(f"the extract of {new[0]} is older than that of {loads[-1][0]}, which the history holds already")
    calendar = [loads[-1][0] if loads else new[0] - dt.timedelta(days=1), *new]
    days = F.array(*[F.lit(d) for d in calendar])
    columns = [c for c in extracts.columns if c != AT]
    state = F.struct(*columns).alias("state")
    rows = extracts.where(F.col(AT).isin(new)).select(
        state, F.array_position(days, F.col(AT)).cast("int").alias("place"), F.lit(None).cast("date").alias("since"))
    if loads:
        rows = rows.unionByName(store.read(CURRENT).select(state, F.lit(1).alias("place"), F.col("valid_from").alias("since")))
    states = states_in(rows, calendar)
    folder = store.scratch("past_order_states")
    all_states = store.scratch("order_states")
    states.write.parquet(all_states)
    states = store.spark.read.parquet(all_states)
    states.where("valid_to IS NOT NULL").write.parquet(folder)
    listed = store.spark.createDataFrame([*loads, *[(d, folder) for d in new]], f"{AT} date, folder string")
    store.replace({CURRENT: states.where("valid_to IS NULL").drop("valid_to"), LOADED: listed})


def history(store: TableStore) -> DataFrame:
    """All states of all orders, with ``valid_from`` and ``valid_to`` (NULL while a state holds)."""
    current = store.read(CURRENT).withColumn("valid_to", F.lit(None).cast("date"))
    return current.unionByName(store.spark.read.schema(current.schema).parquet(*sorted({folder for _, folder in _loads(store)})))


def as_known_on(store: TableStore, date: dt.date | str) -> DataFrame:
    """All orders as the last extract up to ``date`` showed them."""
    day = F.lit(as_date(date))
    return history(store).where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop(
        "valid_from", "valid_to")
