"""Loading, building, publishing and refreshing the stored warehouse.

Every write replaces its table in full, so a rerun on the same input leaves
identical tables.  The cleaned lines feed five dimensions and the fact; they
are written once to the checkpoint folder (:func:`starmart.session.materialize`)
so the six consumers do not recompute them.  The fact is written after all
dimensions and reads the stored dimensions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import is_valid_date
from starmart.plans import marts
from starmart.plans.sales import clean_sales, stage_sales
from starmart.session import materialize
from starmart.sources import TableStore, clean_namespace, describe_table, preview, publish_view

log = logging.getLogger(__name__)

RAW_TABLE = "sale_report"
LOOKUP_TABLE = "state_lookup"
ACCEPTED_TABLE = "sale_report_accepted"
QUARANTINE_TABLE = "sale_report_quarantine"


@dataclass
class LoadResult:
    """A stored table with its column listing and a five-row sample."""

    table: DataFrame
    columns: DataFrame
    sample: DataFrame


def load_export(store: TableStore, raw: DataFrame, name: str = RAW_TABLE) -> LoadResult:
    """Store the raw export as table ``name`` (replacing any earlier load),
    then list its columns and take five sample rows as a load check."""
    table = store.replace(raw, name)
    columns = describe_table(table)
    sample = preview(table, 5)
    log.info("loaded %s: %s", name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema))
    return LoadResult(table, columns, sample)


def seed_lookup(store: TableStore, lookup: DataFrame, name: str = LOOKUP_TABLE) -> DataFrame:
    """Store a lookup exactly as given (all rows, case and spaces kept)."""
    return store.replace(lookup, name)


# Names of the quarantine rules of the raw export, in reporting order.
QUARANTINE_RULE_NAMES = [
    "order_id_missing", "date_missing", "date_invalid", "sku_missing", "currency_not_inr", "country_not_in",
]


def quarantine_rules() -> list[tuple[str, F.Column]]:
    """Each quarantine rule with the condition under which a row fails it."""
    conditions = [
        F.col("order_id").isNull(),
        F.col("date").isNull(),
        F.col("date").isNotNull() & ~is_valid_date("date"),
        F.col("sku").isNull(),
        F.col("currency").isNotNull() & (F.col("currency") != "INR"),
        F.col("ship_country").isNotNull() & (F.col("ship_country") != "IN"),
    ]
    return list(zip(QUARANTINE_RULE_NAMES, conditions))


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``reasons``: the names of the failed rules, in rule order
    (empty when the row is fit for the warehouse)."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in quarantine_rules()])
    return raw.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def quarantine_invalid_lines(store: TableStore, raw: DataFrame) -> DataFrame:
    """Split the raw export: rows failing a rule go, with their reasons, to
    the quarantine table; the rest, unchanged, to the accepted table.  Returns
    ``(index, reasons)`` of the quarantined rows as stored.  The rules are
    row-local, so each table is written by its own scan of the export."""
    tagged = quarantine_reasons(raw)
    bad = F.size("reasons") > 0
    quarantined = store.replace(tagged.where(bad), QUARANTINE_TABLE)
    store.replace(tagged.where(~bad).drop("reasons"), ACCEPTED_TABLE)
    return quarantined.select("index", "reasons")


def build_star(lines: DataFrame, store: TableStore, namespace: str | None = None) -> dict[str, DataFrame]:
    """Write the five dimensions, then the fact (which reads the stored
    dimensions), each replacing its table.  Returns the stored tables."""
    stored: dict[str, DataFrame] = {}
    for name, dim in marts.build_dimensions(lines, keep=materialize).items():
        stored[name] = store.replace(dim, name, namespace)
    stored["fact_sales"] = store.replace(marts.fact_sales(lines, stored), "fact_sales", namespace)
    return stored


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def build_sales_mart(store: TableStore, raw: DataFrame, states: DataFrame) -> DataFrame:
    """Full build: publish the staging and cleaned views (unstored), write the
    dimensions and then the fact.  Returns ``(relation, row_count)`` of the
    eight relations."""
    staged = publish_view(stage_sales(raw), "stg_sales")
    cleaned = publish_view(clean_sales(staged, states), "int_sales")
    lines = materialize(cleaned)
    stored = build_star(lines, store)
    return _counts({"stg_sales": staged, "int_sales": lines, **stored})


def publish_marts(store: TableStore, lines: DataFrame, namespace: str | None) -> DataFrame:
    """Write the six marts into ``namespace`` (trimmed; blank means the
    default).  Returns ``(relation, namespace, row_count)``."""
    ns = clean_namespace(namespace)
    stored = build_star(materialize(lines), store, ns)
    return _counts(stored).select("relation", F.lit(ns).alias("namespace"), "row_count")


def refresh_marts(store: TableStore, merged_lines: DataFrame) -> DataFrame:
    """Rebuild and replace the dimensions and the fact from merged cleaned
    lines; returns the stored fact."""
    return build_star(materialize(merged_lines), store)["fact_sales"]


# ------------------------------------------------------ expected-result SQL

LOAD_SALE_REPORT_SQL = "SELECT * FROM sale_report"

SEED_STATE_LOOKUP_SQL = "SELECT * FROM state_lookup"

DESCRIBE_SALE_REPORT_SQL = """SELECT column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       CAST(ordinal_position AS INT) AS position
FROM information_schema.columns WHERE table_name = 'sale_report'"""

QUARANTINE_INVALID_LINES_SQL = """SELECT "index", reasons FROM (
    SELECT "index", list_filter([
        CASE WHEN order_id IS NULL THEN 'order_id_missing' END,
        CASE WHEN date IS NULL THEN 'date_missing' END,
        CASE WHEN date IS NOT NULL AND try_strptime(date, '%m-%d-%y') IS NULL THEN 'date_invalid' END,
        CASE WHEN sku IS NULL THEN 'sku_missing' END,
        CASE WHEN currency IS NOT NULL AND currency <> 'INR' THEN 'currency_not_inr' END,
        CASE WHEN ship_country IS NOT NULL AND ship_country <> 'IN' THEN 'country_not_in' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM sale_report)
WHERE len(reasons) > 0"""
