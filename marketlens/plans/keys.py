"""Keys across the marketplace tables: checks, generated ids, deletes, re-keys.

The declared keys (see :mod:`marketlens.model`) are enforced by jobs, not
by storage.  Changes that span tables (a cascading delete, a key update)
derive every new table from the same inputs and stage all of them before
any is swapped in; a change that a restricting reference or a key collision
forbids raises before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.model import FOREIGN_KEYS, GEO_ID, GEO_ORDER, PRIMARY_KEYS, TABLES
from marketlens.operators import integrity
from marketlens.operators.cleaning import distinct_by_key, unconflicted_columns
from marketlens.operators.dense_ids import add_dense_id
from marketlens.operators.integrity import ConstraintError
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.cleaning import cleaned, count_rows, summary, with_cleaned
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]
SUMMARY = "table_name string, rows_changed bigint, rows_after bigint"


# -- checks -------------------------------------------------------------------

def primary_key_violations(t: Tables, keys: Mapping[str, tuple[str, ...]] = PRIMARY_KEYS) -> DataFrame:
    """Key values that repeat or hold a NULL, for every keyed table.

    Columns: table_name, key_first (text), key_second (int, NULL for
    one-column keys), row_count, has_null.  Empty when every key holds.
    """
    parts = []
    for name, cols in keys.items():
        v = integrity.primary_key_violations(t[name], cols)
        second = F.col(cols[1]).cast("int") if len(cols) > 1 else F.lit(None).cast("int")
        parts.append(v.select(F.lit(name).alias("table_name"),
                              F.col(cols[0]).cast("string").alias("key_first"),
                              second.alias("key_second"), "row_count", "has_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_keys(t: Tables) -> dict[str, DataFrame]:
    """The cleaned tables reduced to their own keys and the columns that references use."""
    out = {}
    for name, df in t.items():
        keys = PRIMARY_KEYS.get(name, ())
        used = [fk.child_column for fk in FOREIGN_KEYS if fk.child == name]
        used += [fk.parent_column for fk in FOREIGN_KEYS if fk.parent == name]
        columns = list(dict.fromkeys([*keys, *used]))
        if name == "order_review":
            out[name] = unconflicted_columns(df, "review_id", columns)
        elif keys:
            out[name] = distinct_by_key(df.select(*columns), keys)
        else:
            # Locations are only referred to, so their repeats don't count.
            out[name] = df.select(*columns)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def foreign_key_orphans(t: Tables, foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Per reference: child values without a parent, with their child row count.

    Each table is read once for all its references: a row gives one (reference,
    value) pair per reference, and the pairs of all tables are counted and
    matched together.  Hot values collapse before the shuffle.
    """
    used, known = [], []
    for name in dict.fromkeys(fk.child for fk in foreign_keys):
        pairs = [F.struct(F.lit(fk.name).alias("constraint_name"), F.col(fk.child_column).cast("string").alias("fk_value"))
                 for fk in foreign_keys if fk.child == name]
        used.append(t[name].select(F.explode(F.array(*pairs)).alias("_pair")).select("_pair.*"))
    for name, column in dict.fromkeys((fk.parent, fk.parent_column) for fk in foreign_keys):
        names = [F.lit(fk.name) for fk in foreign_keys if (fk.parent, fk.parent_column) == (name, column)]
        known.append(t[name].select(F.col(column).cast("string").alias("fk_value")).distinct()
                     .select(F.explode(F.array(*names)).alias("constraint_name"), "fk_value"))
    counted = (_union(used).where(F.col("fk_value").isNotNull())
               .groupBy("constraint_name", "fk_value").agg(F.count(F.lit(1)).alias("row_count")))
    return counted.join(_union(known), ["constraint_name", "fk_value"], "left_anti")


def validate_constraints(t: Tables) -> DataFrame:
    """One row per declared key with its number of violations.

    Primary keys count key values that repeat (exact copies included) or hold
    a NULL; foreign keys count child rows whose value has no parent.
    """
    spark = next(iter(t.values())).sparkSession
    names = ([(f"pk_{n}", n) for n in PRIMARY_KEYS] + [(fk.name, fk.child) for fk in FOREIGN_KEYS])
    constraints = spark.createDataFrame(names, "constraint_name string, table_name string")
    pk = (primary_key_violations(t)
          .groupBy(F.concat(F.lit("pk_"), "table_name").alias("constraint_name"))
          .agg(F.count(F.lit(1)).alias("violations")))
    fk = foreign_key_orphans(t).groupBy("constraint_name").agg(F.sum("row_count").alias("violations"))
    found = pk.unionByName(fk)
    return (constraints.join(found, "constraint_name", "left")
            .select("constraint_name", "table_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


# -- generated location key --------------------------------------------------------

def add_geolocation_ids(t: Tables) -> DataFrame:
    """Distinct location rows numbered 1..n in (prefix, lat, lng, city, state) order.

    Undeclared columns are kept; rows that differ only there follow their order.
    """
    rows = t["geo_location"].distinct()
    others = [c for c in rows.columns if c not in GEO_ORDER]
    return add_dense_id(rows, GEO_ID, [F.asc_nulls_first(c) for c in (*GEO_ORDER, *others)])


# -- preparing a database ------------------------------------------------------

def prepare_database(t: Tables, store: TableStore) -> DataFrame:
    """Clean every table, number locations, check keys, then swap all tables in.

    Cleaned tables are staged and checked before any live table changes; a
    repeated or NULL primary key refuses the swap.  Orphans are reported but
    do not block.  Rerunning after a stop yields the same tables.
    """
    for name in TABLES:
        if name != "geo_location":
            store.stage(name, cleaned(t, name))
    store.stage("geo_location", add_geolocation_ids(t))
    staged = {name: store.read_staged(name) for name in TABLES}
    keys = dict(PRIMARY_KEYS, geo_location=(GEO_ID,))
    pk_counts = count_rows({n: integrity.primary_key_violations(staged[n], cols) for n, cols in keys.items()})
    bad = [n for n, v in pk_counts.items() if v]
    if bad:
        raise ConstraintError(f"primary key does not hold in {', '.join(sorted(bad))}; nothing was swapped")
    store.swap_all(TABLES)
    live = store.tables(store.names())
    fk = (foreign_key_orphans(live).groupBy("constraint_name").agg(F.sum("row_count").alias("n")))
    child_of = F.create_map(*[F.lit(x) for f in FOREIGN_KEYS for x in (f.name, f.child)])
    fk_by_table = (fk.groupBy(F.element_at(child_of, F.col("constraint_name")).alias("table_name"))
                   .agg(F.sum("n").alias("fk_orphans")))
    pk_by_table = summary(store.spark, list(pk_counts.items()), "table_name string, pk_violations bigint")
    rows_out = summary(store.spark, list(count_rows(live).items()), "table_name string, rows_out bigint")
    return (rows_out
            .join(pk_by_table, "table_name", "left").join(fk_by_table, "table_name", "left")
            .select("table_name", "rows_out",
                    F.coalesce("pk_violations", F.lit(0)).cast("bigint").alias("pk_violations"),
                    F.coalesce("fk_orphans", F.lit(0)).cast("bigint").alias("fk_orphans")))


# -- changes across tables ------------------------------------------------------

def _written(store: TableStore, label: str, df: DataFrame) -> DataFrame:
    """``df`` written next to the store's tables and read back, for steps that use it several times."""
    path = store.scratch(label)
    df.write.parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def _replace(store: TableStore, live: Tables, changed: Tables, affected: Tables, report: tuple[str, ...]) -> DataFrame:
    """Write the changed tables, each once; rows affected and rows left per table, ``report`` tables included."""
    others = [n for n in report if n not in changed]
    before = count_rows({**affected, **{n: live[n] for n in others}})
    store.replace(changed)
    after = count_rows(store.tables(changed))
    return summary(store.spark, [(n, before[n], after[n]) for n in changed] + [(n, 0, before[n]) for n in others],
                   SUMMARY)


def delete_with_cascade(store: TableStore, table: str, where: Column | DataFrame, key=None,
                        report: tuple[str, ...] = (), live: Tables | None = None) -> DataFrame:
    """Delete rows of a table and carry that along all references; stage all changes, then swap.

    CASCADE references lose the child rows, SET NULL references have their
    column cleared.  The tables are those of the store, or ``live``, such as
    cleaned tables that were not written yet; only changed tables are written.
    Returns rows_changed (rows deleted or cleared) and rows_after for the
    changed tables and for any extra ``report`` tables.
    """
    live = live or store.tables(store.names())
    if isinstance(where, DataFrame):
        where = _written(store, f"{table}_deleted_keys", where)
    changed, affected = integrity.delete_cascade(live, table, where, key)
    return _replace(store, live, changed, affected, report)


def delete_restricted(store: TableStore, table: str, where: Column | DataFrame, child: str,
                      child_column: str, live: Tables | None = None) -> DataFrame:
    """Delete rows of ``table`` unless child rows still refer to them (RESTRICT).

    ``where`` is a condition or a DataFrame of the table's key values; ``live``
    as in :func:`delete_with_cascade`.
    Returns the blocking child rows; only when there are none is the table
    rewritten without the deleted rows.  The blockers are written next to the
    store, so the returned rows stay readable after a rewrite.
    """
    live = live or store.tables(store.names())
    key = PRIMARY_KEYS[table][0]
    kept, doomed = integrity.split_rows(live[table], where, [key])
    found = _written(store, f"{table}_delete_blockers",
                     integrity.delete_blockers(live[child], child_column, doomed.select(key), key))
    if found.isEmpty():
        store.replace({table: kept})
    return found


def rekey(store: TableStore, parent: str, key: str, mapping: DataFrame,
          report: tuple[str, ...] = (), unique: bool = True, live: Tables | None = None) -> DataFrame:
    """Apply an old -> new mapping to a parent key and every reference to it.

    ``mapping`` has columns ``old`` and ``new``; ``live`` as in
    :func:`delete_with_cascade`.  If a new key would equal another row's key,
    or an old key has two new ones, nothing is written and
    :class:`ConstraintError` is raised; ``unique=False`` skips that check for a
    parent column that is not a key (such as the zip prefix of locations).
    Returns rows_changed (rows whose value changed) and rows_after.
    """
    live = live or store.tables(store.names())
    mapping = _written(store, f"{parent}_key_mapping", mapping.where(F.col("old") != F.col("new")).distinct())
    if not mapping.groupBy("old").count().where("count > 1").isEmpty():
        raise ConstraintError(f"the mapping gives a value of {parent}.{key} more than one new value")
    columns = {parent: key} | {fk.child: fk.child_column for fk in FOREIGN_KEYS
                               if fk.parent == parent and fk.parent_column == key}
    changed = {n: integrity.apply_mapping(live[n], c, mapping) for n, c in columns.items()}
    if unique:
        integrity.check_new_keys_unique(changed[parent], key, mapping)
    old_keys = broadcast_if_small(mapping.select("old"))
    affected = {n: live[n].join(old_keys.withColumnRenamed("old", c), c, "left_semi") for n, c in columns.items()}
    return _replace(store, live, changed, affected, report)


def upper_case_mapping(df: DataFrame, key: str) -> DataFrame:
    """Map each distinct key value of ``df`` to its upper-case form."""
    return df.select(F.col(key).alias("old")).distinct().select("old", F.upper("old").alias("new"))


def most_accounts_person(customers: DataFrame) -> DataFrame:
    """The person owning the most accounts (ties: smallest id), as a one-row table."""
    return (customers.groupBy("customer_unique_id").agg(F.countDistinct("customer_id").alias("n"))
            .orderBy(F.desc("n"), F.asc("customer_unique_id")).limit(1).select("customer_unique_id"))


def busiest_seller(items: DataFrame) -> DataFrame:
    """The seller with the most item lines (ties: smallest id), as a one-row table."""
    return (items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("seller_id")).limit(1).select("seller_id"))



# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

def _pk_sql(source: str, name: str, cols: tuple[str, ...]) -> str:
    second = f"CAST({cols[1]} AS INTEGER)" if len(cols) > 1 else "CAST(NULL AS INTEGER)"
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{name}' AS table_name, CAST({cols[0]} AS VARCHAR) AS key_first, {second} AS key_second, "
            f"COUNT(*) AS row_count, ({nulls}) AS has_null FROM {source} GROUP BY {', '.join(cols)} "
            f"HAVING COUNT(*) > 1 OR bool_or({nulls})")


def _fk_sql(child: str, parent: str, fk) -> str:
    return (f"SELECT '{fk.name}' AS constraint_name, CAST(ch.{fk.child_column} AS VARCHAR) AS fk_value, "
            f"COUNT(*) AS row_count FROM {child} ch WHERE ch.{fk.child_column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} pa WHERE pa.{fk.parent_column} = ch.{fk.child_column}) "
            f"GROUP BY ch.{fk.child_column}")


PRIMARY_KEY_VIOLATIONS_SQL = with_cleaned(*PRIMARY_KEYS) + "\n" + "\nUNION ALL\n".join(
    _pk_sql(f"c_{n}", n, cols) for n, cols in PRIMARY_KEYS.items())

FOREIGN_KEY_ORPHANS_SQL = with_cleaned(*TABLES) + "\n" + "\nUNION ALL\n".join(
    _fk_sql(f"c_{fk.child}", f"c_{fk.parent}", fk) for fk in FOREIGN_KEYS)

VALIDATE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'pk_{n}' AS constraint_name, '{n}' AS table_name, "
     f"(SELECT COUNT(*) FROM ({_pk_sql(n, n, cols)})) AS violations" for n, cols in PRIMARY_KEYS.items()]
    + [f"SELECT '{fk.name}', '{fk.child}', "
       f"CAST((SELECT COALESCE(SUM(row_count), 0) FROM ({_fk_sql(fk.child, fk.parent, fk)})) AS BIGINT)"
       for fk in FOREIGN_KEYS])

ADD_GEOLOCATION_IDS_SQL = (
    "SELECT row_number() OVER (ORDER BY " + ", ".join(f"{c} NULLS FIRST" for c in GEO_ORDER)
    + ") AS geolocation_id, * FROM (SELECT DISTINCT * FROM geo_location)")

PREPARE_DATABASE_SQL = with_cleaned(*TABLES) + ",\norphans AS (" + "\nUNION ALL\n".join(
    f"SELECT '{fk.child}' AS table_name, row_count FROM ({_fk_sql(f'c_{fk.child}', f'c_{fk.parent}', fk)})"
    for fk in FOREIGN_KEYS) + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM c_{n}) AS rows_out, CAST(0 AS BIGINT) AS pk_violations, "
    f"CAST((SELECT COALESCE(SUM(row_count), 0) FROM orphans WHERE table_name = '{n}') AS BIGINT) AS fk_orphans"
    for n in TABLES)
