"""Small hand-built inputs for tests.

The rows below are made up for the tests: order ids, SKUs, cities and state
codes are invented and only shaped like the real export.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.sources import RAW_SALES_COLUMNS, RAW_SALES_SCHEMA, STATE_LOOKUP_SCHEMA, UPDATES_SCHEMA

# Golden rows: each exercises a cleaning rule.  Columns follow the raw export.
GOLDEN_ROWS = [
    # index, order_id, date, status, fulfilment, sales_channel, ship_service_level, style, sku,
    # category, size, asin, courier_status, qty, currency, amount, ship_city, ship_state,
    # ship_postal_code, ship_country, promotion_ids, b2b, fulfilled_by, unnamed_22
    (0, "A-1", "04-30-22", "Shipped - Delivered to Buyer", "Merchant", "Web", "Standard", "SET389",
     "SET389-S", "Set", "S", "B01", "Shipped", 2, "INR", 100.5, "MORVANI", "VL", 400081, "IN",
     "P1,P2", False, "Quick Ship", None),
    (1, "A-1", "05-02-22", "Pending", "Merchant", "Web", "Standard", "SET389", "SET389-S", "Set",
     "S", "B01", "Shipped", 9, "INR", 1.0, "PELU", "VL", 411001, "IN", None, False, "Quick Ship", None),
    (2, "A-1", "04-30-22", "Cancelled", "Merchant", "Web", "Standard", "K1", "K1-M", "kurta", "M",
     "B02", None, -1, None, None, "Morvani", "VELKORA/ORN", 400081, "IN", None, False, None, None),
    (3, "A-2", "01-01-22", "Shipped - Returned to Seller", "Platform", "Web", "Expedited", "K1", "K1-M",
     "kurta", "M", "B03", "Shipped", 1, "INR", -250.0, "JELPUR", "TR", 302001, "IN", None, True, None,
     None),
    (4, "A-3", "05-01-22", "Pending - Waiting for Pick Up", "Platform", "Web", "Expedited", "K1",
     "K1-L", "kurta", "L", "B04", None, None, "INR", 80.0, None, None, None, None, None, False, None,
     None),
    (5, "A-4", "07-04-22", "Shipped - Damaged", "Platform", "Store", "Standard", "K1", "K1-L", "kurta",
     "L", "B04", "Shipped", 3, "INR", 10.0, "Jelpur", "Tarnsha", 302001, "IN", None, False, None,
     None),
    (6, "A-5", "10-03-22", "Shipped - Picked Up", "Platform", "Web", "Expedited", "K1", "K1-L", "kurta",
     "L", "B04", "Shipped", 1, "INR", 20.0, "Moli", "Pelnab / Moli", 160062, "IN", None, False,
     None, None),
    (7, "A-6", "10-03-22", "Shipping", "Platform", "Web", "Expedited", "K1", "K1-L", "kurta", "L",
     "B04", "Unshipped", 1, "INR", 0.0, "Pirun", "ELRISSA", 752001, "IN", None, False, None, None),
]

# A lookup with repeated codes, a trailing space and capitalised names.
GOLDEN_LOOKUP = [
    ("VL", "velkora", 2),
    ("TR", "tarnisha", 3),
    ("TR", "tarnsha", 4),
    ("ON", "omber and nilsa ", 5),
    ("PD", "pundrik", 6),
    ("TR", "Tarnisha", 7),
    ("TARNSHA", "Tarnisha", 8),
    ("ELRISSA", "Elrisa", 9),
    ("PD", "Pundrik", 10),
]


def raw_frame(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows if rows is not None else GOLDEN_ROWS, RAW_SALES_SCHEMA)


def lookup_frame(spark: SparkSession, rows=None):
    return spark.createDataFrame(rows if rows is not None else GOLDEN_LOOKUP, STATE_LOOKUP_SCHEMA)


def updates_frame(spark: SparkSession, rows):
    """Re-export rows: (export_file, exported_at) followed by a raw row."""
    return spark.createDataFrame(rows, UPDATES_SCHEMA)


def with_changes(row: tuple, **changes) -> tuple:
    values = list(row)
    for name, value in changes.items():
        values[RAW_SALES_COLUMNS.index(name)] = value
    return tuple(values)
