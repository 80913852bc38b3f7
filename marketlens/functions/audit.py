"""Audit payloads: a row's chosen fields as one compact JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The fields of an order that its insert record carries, in payload order.
ORDER_PAYLOAD = ("customer_id", "order_status", "order_purchase_timestamp")


def json_payload(df_schema: T.StructType, fields: Sequence[str]) -> Column:
    """A JSON object of ``fields`` in the given order, every value as a string.

    Times are written as ``yyyy-MM-dd HH:mm:ss``; NULL becomes JSON null, so
    every key is always present; there are no spaces between tokens.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = []
    for name in fields:
        dtype = types[name]
        if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
            # Formatting would pass through the session's time zone and can move the hour.
            value = F.substring(F.col(name).cast("timestamp_ntz").cast("string"), 1, len(JSON_TIME_FORMAT))
        elif isinstance(dtype, T.TimestampType):
            value = F.date_format(F.col(name), JSON_TIME_FORMAT)
        else:
            value = F.col(name).cast("string")
        parts.append(value.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
