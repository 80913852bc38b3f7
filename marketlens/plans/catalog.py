"""Jobs on the tables of a named database, read and replaced by qualified name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import TABLES
from marketlens.plans import reports
from marketlens.plans.cleaning import cleaned
from marketlens.sources.tables import load_catalog_tables

# The measure that is summed up for each report.
MEASURES = {"sales_by_seller": "total_sales", "top_customers_in_period": "total_spent",
            "avg_review_by_seller": "avg_review_score", "orders_in_period": "total_paid",
            "top_products_in_period": "units_sold", "most_delayed_orders": "days_late",
            "top_customers_by_payment": "total_spent", "avg_delivery_days_by_state": "avg_delivery_days"}


def save_tables(tables: Mapping[str, DataFrame], database: str) -> None:
    """Store tables in a database that has none of these names yet."""
    for name, df in tables.items():
        df.write.saveAsTable(f"{database}.{name}")


def _finish_replacement(spark: SparkSession, database: str, name: str, present: set[str]) -> None:
    """Move in the cleaned copy of a table that a stopped run had moved aside.

    Only that run left both a ``_before_`` and a ``_cleaned_`` table: a finished
    one has renamed its copy, and one that stopped earlier moved nothing aside.
    """
    staged = {n.removeprefix(f"{name}_cleaned_") for n in present if n.startswith(f"{name}_cleaned_")}
    stopped = {run for run in staged if f"{name}_before_{run}" in present} or staged
    if len(stopped) > 1:
        raise ValueError(f"{database}.{name} is missing and several copies could replace it: {sorted(stopped)}")
    for run in stopped:
        spark.sql(f"ALTER TABLE {database}.{name}_cleaned_{run} RENAME TO {database}.{name}")


def clean_catalog_tables(spark: SparkSession, database: str, names=TABLES) -> None:
    """Replace the tables of a database by their cleaned rows, under the same names.

    All cleaned tables are written before the first is replaced.  A replaced table
    stays as ``<name>_before_<run>`` until its owner drops it, as does what a
    stopped run had staged; a table that was clean already is left alone.  If a
    run stops between the two renames of a table, the next one finishes them.
    """
    run = uuid.uuid4().hex[:8]
    present = {r.name for r in spark.catalog.listTables(database) if not r.isTemporary}
    for name in names:
        if name not in present:
            _finish_replacement(spark, database, name, present)
    tables = load_catalog_tables(spark, database, names)
    for name in names:
        cleaned(tables, name).write.saveAsTable(f"{database}.{name}_cleaned_{run}")
    for name in names:
        live, staged = f"{database}.{name}", f"{database}.{name}_cleaned_{run}"
        if spark.table(staged).count() == tables[name].count():  # cleaning only takes rows out
            spark.sql(f"DROP TABLE {staged}")
        else:
            spark.sql(f"ALTER TABLE {live} RENAME TO {database}.{name}_before_{run}")
            spark.sql(f"ALTER TABLE {staged} RENAME TO {live}")


def refresh_reports(spark: SparkSession, database: str) -> DataFrame:
    """Clean a database in place and store the eight reports there, each under its own name.

    Returns one row per report: its rows, and the sum of its measure.  Reports of
    an earlier run are replaced.
    """
    clean_catalog_tables(spark, database)
    t = load_catalog_tables(spark, database)
    parts = []
    for name, measure in MEASURES.items():
        table = f"{database}.{name}"
        reports.REPORTS[name](t).write.mode("overwrite").saveAsTable(table)
        parts.append(spark.table(table).agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"),
            F.sum(measure).cast("decimal(38,4)").alias("measure_total")))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

_REPORT_SQL = {name: getattr(reports, f"{name.upper()}_SQL") for name in MEASURES}
REFRESH_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, COUNT(*) AS row_count, CAST(SUM({measure}) AS DECIMAL(38,4)) AS measure_total "
    f"FROM ({_REPORT_SQL[name]})" for name, measure in MEASURES.items())
