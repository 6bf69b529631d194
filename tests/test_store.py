"""Stored tables, namespaces, CSV exports and load checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from starmart.plans import warehouse
from starmart.sources import (
    RAW_SALES_COLUMNS,
    RAW_SALES_SCHEMA,
    TableStore,
    clean_namespace,
    describe_table,
    read_csv,
    read_lookup_csv,
    read_table,
    snake_case,
)
from tests.compare import diff, spark_rows
from tests.rows import GOLDEN_ROWS, lookup_frame, raw_frame

# Headers of the original export file, in export order.
EXPORT_HEADERS = [
    "index", "Order ID", "Date", "Status", "Fulfilment", "Sales Channel ", "ship-service-level", "Style",
    "SKU", "Category", "Size", "ASIN", "Courier Status", "Qty", "currency", "Amount", "ship-city",
    "ship-state", "ship-postal-code", "ship-country", "promotion-ids", "B2B", "fulfilled-by", "Unnamed: 22",
]


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def test_snake_case_headers():
    assert [snake_case(h) for h in EXPORT_HEADERS] == RAW_SALES_COLUMNS


def test_namespace_trimming():
    assert clean_namespace("  analytics_test ") == "analytics_test"
    assert clean_namespace("") == "default"
    assert clean_namespace(None) == "default"
    assert clean_namespace("   ") == "default"


def test_replace_never_appends(spark):
    store = fresh_store(spark)
    raw = raw_frame(spark)
    first = spark_rows(warehouse.load_export(store, raw).table)
    result = warehouse.load_export(store, raw)
    assert not diff(spark_rows(result.table), first)
    assert result.table.count() == len(GOLDEN_ROWS)
    assert spark.table("default.sale_report").count() == len(GOLDEN_ROWS)
    assert result.sample.count() == 5


def test_lookup_kept_exactly(spark):
    store = fresh_store(spark)
    lookup = lookup_frame(spark)
    stored = warehouse.seed_lookup(store, lookup)
    assert not diff(spark_rows(stored), spark_rows(lookup))
    assert stored.where(F.col("state_name") == "omber and nilsa ").count() == 1


def test_csv_round_trip_with_export_headers(spark):
    """A CSV written with the export's own headers, quoted commas and doubled
    quotes reads back into the declared schema unchanged."""
    raw = raw_frame(spark).withColumn(
        "promotion_ids", F.when(F.col("index") == 3, F.lit('Say "hi", then, P9')).otherwise(F.col("promotion_ids"))
    ).withColumn("status", F.when(F.col("index") == 6, F.lit(" Shipped ")).otherwise(F.col("status")))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "export")
    (
        raw.toDF(*EXPORT_HEADERS).write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    )
    back = read_csv(spark, folder, RAW_SALES_SCHEMA)
    assert back.where("size(rejected) > 0").count() == 0
    back = back.drop("rejected")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in RAW_SALES_SCHEMA]
    assert not diff(spark_rows(back), spark_rows(raw))


def test_csv_accepts_float_formatted_integers(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "one.csv")
    with open(path, "w") as handle:
        handle.write("index,Qty,ship-postal-code,Amount\n7,2.0,400081.0,1.5\n")
    row = read_csv(spark, path, RAW_SALES_SCHEMA).first()
    assert (row["index"], row["qty"], row["ship_postal_code"], row["amount"], row["order_id"]) == (7, 2, 400081, 1.5, None)


def test_csv_reports_what_it_cannot_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "bad.csv")
    with open(path, "w") as handle:
        handle.write('b2b,index,qty,Amount,extra,status\nmaybe,1,1.7,"1,234.50",x,"a ""b"",\nc"\nTrue,2,,"",y,""\n')
    one, two = read_csv(spark, path, RAW_SALES_SCHEMA).orderBy("index").collect()
    assert one.rejected == ["qty=1.7", "amount=1,234.50", "b2b=maybe"]
    assert (one.qty, one.amount, one.b2b, one.status) == (None, None, None, 'a "b",\nc')
    assert (two.rejected, two.qty, two.amount, two.b2b, two.status) == ([], None, None, True, None)


@pytest.mark.parametrize("status", ["Shipped, paid", 'two\nlines, ""\n\n"quoted"\n', "\n"])
def test_many_tasks_read_one_csv_file(spark, status):
    """Wherever the file is divided, also inside a quoted field, its records stay whole."""
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "long.csv")
    with open(path, "w") as handle:
        quoted = status.replace('"', '""')
        handle.write("Status,index\n" + "".join(f'"{quoted}",{i}\n' for i in range(200)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        back = read_csv(spark, path, RAW_SALES_SCHEMA)
        assert "FileScan text" in back._jdf.queryExecution().executedPlan().toString()  # divided, unlike CSV with line breaks
        assert sorted((row["index"], row.status) for row in back.collect()) == [(i, status) for i in range(200)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lookup_csv_is_ranked_by_its_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "lookup.csv")
    with open(path, "w") as handle:
        handle.write('code,name\nVL,velkora \nTR,tarnisha\nVL,""\n')
    assert [tuple(r) for r in read_lookup_csv(spark, path).collect()] == [("VL", "velkora ", 2), ("TR", "tarnisha", 3), ("VL", "", 4)]


def test_partitioned_table_is_read_by_name(spark):
    store = fresh_store(spark)
    store.replace(spark.range(8).selectExpr("id", "id % 3 as part"), "parts", "by_name", partition_by=["part"])
    assert spark.table("by_name.parts").count() == 8


def test_describe_positions(spark, small_dir):
    rows = describe_table(read_table(spark, small_dir, "sale_report")).collect()
    assert [r.column_name for r in rows] == RAW_SALES_COLUMNS
    assert rows[0].position == 1 and rows[-1].position == 24
    assert {r.data_type for r in rows} == {"bigint", "string", "double", "boolean"}


def test_quarantine_splits_rows(spark):
    store = fresh_store(spark)
    rows = [*GOLDEN_ROWS]
    rows[0] = tuple(v if i != 2 else "13-45-22" for i, v in enumerate(rows[0]))
    rows[1] = tuple(v if i not in (1, 19) else (None if i == 1 else "NP") for i, v in enumerate(rows[1]))
    got = {r["index"]: r.reasons for r in warehouse.quarantine_invalid_lines(store, raw_frame(spark, rows)).collect()}
    assert got == {0: ["date_invalid"], 1: ["order_id_missing", "country_not_in"]}
    accepted = store.read(warehouse.ACCEPTED_TABLE)
    assert accepted.count() == len(rows) - 2
