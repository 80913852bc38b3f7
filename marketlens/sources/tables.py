"""Read the eight marketplace tables with their declared schemas.

A table lives at ``<location>/<name>.parquet`` (a file or a folder of part
files).  Types are never inferred: the declared schema decides every column's
type, and a column the file stores in a narrower or compatible type is cast
to it.  Columns the model does not know pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.model import SCHEMAS, TABLES


class SchemaError(ValueError):
    """A table lacks a required column or stores one in an unreadable type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _readable_as(found: T.DataType, declared: T.DataType) -> bool:
    """Whether values stored as ``found`` convert to ``declared`` without loss."""
    if found == declared:
        return True
    if isinstance(declared, T.StringType):
        return isinstance(found, (*_INTEGRAL, T.StringType, T.DecimalType))
    if isinstance(declared, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return (found.scale <= declared.scale
                    and found.precision - found.scale <= declared.precision - declared.scale)
        return isinstance(found, _INTEGRAL) and declared.precision - declared.scale >= 19
    if isinstance(declared, _INTEGRAL):
        order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
        return (isinstance(found, _INTEGRAL)
                and order.index(type(found)) <= order.index(type(declared)))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(found, (T.TimestampNTZType, T.DateType))
    return False


def conform(df: DataFrame, name: str, schema: T.StructType | None = None,
            required: Iterable[str] | None = None) -> DataFrame:
    """Apply the declared schema of table ``name`` to ``df``.

    Declared columns come first, in declared order and type; undeclared columns
    follow unchanged.  Every declared column must be there, or those ``required``
    names if given, the others becoming typed NULLs.  Raises
    :class:`SchemaError` naming the table and column otherwise.
    """
    schema = schema or SCHEMAS[name]
    required = set(schema.names if required is None else required)
    found = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in found:
            if field.name in required:
                raise SchemaError(f"table {name}: required column {field.name} is missing")
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if not _readable_as(found[field.name], field.dataType):
            raise SchemaError(
                f"table {name}: column {field.name} is stored as "
                f"{found[field.name].simpleString()}, which cannot be read as "
                f"{field.dataType.simpleString()}")
        column = F.col(field.name)
        if found[field.name] != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    declared = {f.name for f in schema.fields}
    columns.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*columns)


# Stored schemas by (path, modification time, size).  Discovering a Parquet
# schema runs a Spark job over the file footers; a table that has not changed
# since the last read is opened with the schema already found.
_STORED_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema the files at ``path`` were written with."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    key = (path, status.getModificationTime(), status.getLen())
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    path = table_path(location, name)
    return conform(spark.read.schema(stored_schema(spark, path)).parquet(path), name)


def load_tables(spark: SparkSession, location: str,
                names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """Read several tables; the result maps table name to DataFrame."""
    return {name: read_table(spark, location, name) for name in names}


def load_catalog_tables(spark: SparkSession, database: str | None = None,
                        names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    """Read tables registered in the session catalog, by plain or database-qualified name."""
    qualified = (lambda n: f"{database}.{n}") if database else (lambda n: n)
    return {name: conform(spark.table(qualified(name)), name) for name in names}


def table_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (repeats included), column_count.

    The counts run as one Spark job: each table contributes a one-row global
    count, and the rows are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
