"""Declared schemas of the warehouse inputs.

The raw export is read with an explicit schema bound by column name, so a
file with a re-ordered or missing column is read correctly and nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 columns of the raw order-line export, headers in lower snake case,
# in export order.
RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("fulfilment", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("ship_service_level", T.StringType()),
        T.StructField("style", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("courier_status", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ship_city", T.StringType()),
        T.StructField("ship_state", T.StringType()),
        T.StructField("ship_postal_code", T.LongType()),
        T.StructField("ship_country", T.StringType()),
        T.StructField("promotion_ids", T.StringType()),
        T.StructField("b2b", T.BooleanType()),
        T.StructField("fulfilled_by", T.StringType()),
        T.StructField("unnamed_22", T.StringType()),
    ]
)

RAW_SALES_COLUMNS = [f.name for f in RAW_SALES_SCHEMA.fields]

# A later re-export: the raw layout after two leading columns naming the file
# and the export instant (UTC).
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        *RAW_SALES_SCHEMA.fields,
    ]
)

# Code-to-name lookup of destination states; ``priority`` is the line number
# in the lookup file and the lowest one wins when a code repeats.
STATE_LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("priority", T.IntegerType()),
    ]
)

SCHEMAS = {
    "sale_report": RAW_SALES_SCHEMA,
    "sale_report_updates": UPDATES_SCHEMA,
    "state_lookup": STATE_LOOKUP_SCHEMA,
}
