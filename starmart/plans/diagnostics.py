"""Diagnostics that explain the warehouse: dirt in the inputs, ambiguous
lookups, hash-key collisions, attribute drift and fact reconciliation.

Where a diagnostic collects values into an array, it first reduces to the
distinct values (an aggregation with map-side combine), so an array holds one
entry per distinct spelling, never one per line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import surrogate_key
from starmart.operators import broadcast_if_small, dropped_rows
from starmart.plans import marts
from starmart.plans.sales import LINE_KEY


def state_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Codes listed more than once: all names by priority, the winning name
    (lowest priority) and the number of rows."""
    by_code = lookup.groupBy("state_code").agg(
        F.array_sort(F.collect_list(F.struct("priority", "state_name"))).alias("__entries"),
        F.min_by("state_name", "priority").alias("chosen_name"),
        F.count(F.lit(1)).alias("rows"),
    )
    return by_code.where(F.col("rows") >= 2).select(
        "state_code",
        F.transform("__entries", lambda e: e["state_name"]).alias("names"),
        "chosen_name",
        "rows",
    )


def _strip_white(col: F.Column) -> F.Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def state_name_variants(lines: DataFrame) -> DataFrame:
    """Resolved states spelled several ways (differing only in case or
    surrounding white space), with their line counts."""
    exact = lines.where(F.col("ship_state").isNotNull()).groupBy("ship_state").agg(
        F.count(F.lit(1)).alias("__n")
    )
    grouped = exact.groupBy(F.lower(_strip_white(F.col("ship_state"))).alias("normal_form")).agg(
        F.array_sort(F.collect_list("ship_state")).alias("variants"),
        F.sum("__n").alias("lines"),
    )
    return grouped.where(F.size("variants") >= 2)


def dropped_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Raw rows discarded by line de-duplication, with the row kept instead."""
    dropped = dropped_rows(raw, LINE_KEY, "index", carry=["status"])
    return dropped.select(
        "index",
        "order_id",
        "sku",
        "kept_index",
        F.col("status").eqNullSafe(F.col("kept_status")).alias("same_status"),
    )


def _collisions(df: DataFrame, relation: str, sk: str, natural: list[str]) -> DataFrame:
    per_key = df.groupBy(F.col(sk).alias("key_value")).agg(
        F.count_distinct(F.struct(*[F.col(c) for c in natural])).alias("natural_keys")
    )
    return per_key.where(F.col("natural_keys") >= 2).select(
        F.lit(relation).alias("relation"), "key_value", "natural_keys"
    )


def surrogate_key_collisions(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Hash keys standing for two or more distinct natural keys (NULL equal to
    NULL), in each dimension and in the fact's line key."""
    parts = [
        _collisions(dims[name], name, marts.DIMENSIONS[name].sk, list(marts.DIMENSIONS[name].keys))
        for name in marts.DIMENSION_ORDER
    ]
    fact_keys = lines.select(*LINE_KEY).withColumn("fact_sales_sk", surrogate_key(*LINE_KEY))
    parts.append(_collisions(fact_keys, "fact_sales", "fact_sales_sk", LINE_KEY))
    return reduce(DataFrame.unionByName, parts)


def dimension_attribute_drift(lines: DataFrame) -> DataFrame:
    """Dimension members whose carried attribute takes two or more values
    (NULL counting as one) across their lines, with the value kept (from the
    lowest row id)."""
    parts = []
    for name in ("dim_product", "dim_location", "dim_channel"):
        dim = marts.DIMENSIONS[name]
        aggs = []
        for a in dim.attrs:
            aggs += [
                F.count_distinct(F.col(a)).alias(f"__d_{a}"),
                F.max(F.col(a).isNull().cast("int")).alias(f"__n_{a}"),
                F.min_by(F.col(a), "row_id").alias(f"__k_{a}"),
            ]
        per_member = lines.groupBy(*dim.keys).agg(*aggs)
        member = F.array(*[F.col(k).cast("string") for k in dim.keys]).alias("member")
        for a in dim.attrs:
            distinct_values = (F.col(f"__d_{a}") + F.col(f"__n_{a}")).cast("bigint")
            parts.append(
                per_member.where(distinct_values >= 2).select(
                    F.lit(name).alias("relation"),
                    member,
                    F.lit(a).alias("attribute"),
                    distinct_values.alias("distinct_values"),
                    F.col(f"__k_{a}").cast("string").alias("kept_value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEYS = ["date_sk", "product_sk", "location_sk", "channel_sk", "order_status_sk"]


def fact_missing_keys(fact: DataFrame) -> DataFrame:
    """Per foreign key: fact rows where it is NULL, and their share."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(k).isNull()).alias(k) for k in FOREIGN_KEYS]
    )
    rows = F.array(
        *[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("null_rows")) for k in FOREIGN_KEYS]
    )
    return agg.select(F.explode(rows).alias("r"), "__rows").select(
        "r.key_column",
        F.col("r.null_rows").cast("bigint").alias("null_rows"),
        F.when(F.col("__rows") > 0, F.col("r.null_rows") / F.col("__rows"))
        .otherwise(F.lit(0.0))
        .alias("null_share"),
    )


def courier_status_collisions(lines: DataFrame, order_status_dim: DataFrame) -> DataFrame:
    """Lines the fact repeats because a missing and a literal 'unknown' courier
    status both match the order-status dimension.

    Counts the matching dimension rows per line by the fact's own join rule,
    without building the fact.
    """
    sentinel = F.lit(marts.COURIER_SENTINEL)
    matches = order_status_dim.groupBy(
        "order_status", "is_cancelled", F.coalesce(F.col("courier_status"), sentinel).alias("__courier")
    ).agg(F.count(F.lit(1)).alias("copies"))
    probe = lines.withColumn("__courier", F.coalesce(F.col("courier_status"), sentinel))
    repeated = broadcast_if_small(matches.where(F.col("copies") > 1))
    joined = probe.join(repeated, ["order_status", "is_cancelled", "__courier"])
    return joined.select("row_id", "order_id", "sku", "order_status", "courier_status", F.col("copies").cast("bigint"))


def fact_reconciliation(raw: DataFrame, lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and totals from raw export to cleaned lines to fact."""
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    clean = lines.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("order_value"), F.lit(0.0)).alias("v"))
    clean_lines = clean.select("n").scalar()
    clean_value = clean.select("v").scalar()
    totals = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.coalesce(F.sum("order_value"), F.lit(0.0)).alias("fact_value")
    )
    return totals.select(
        raw_rows.cast("bigint").alias("raw_rows"),
        (raw_rows - clean_lines).cast("bigint").alias("dropped_duplicates"),
        clean_lines.cast("bigint").alias("clean_lines"),
        F.col("fact_rows").cast("bigint"),
        (F.col("fact_rows") - clean_lines).cast("bigint").alias("extra_fact_rows"),
        clean_value.cast("double").alias("clean_value"),
        F.col("fact_value").cast("double"),
    )


ORDER_ATTRIBUTES = ["order_date", "ship_city", "ship_state", "ship_postal_code", "b2b", "sales_channel"]


def order_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on an order-level attribute.

    An attribute has two or more values (NULL counting as one) exactly when
    its minimum and maximum differ, or when some lines have it and some do
    not -- plain min/max/count aggregates, no distinct counting.
    """
    aggs = [F.count(F.lit(1)).alias("lines")]
    for a in ORDER_ATTRIBUTES:
        c = F.col(a).cast("string") if a == "b2b" else F.col(a)
        aggs += [F.min(c).alias(f"__min_{a}"), F.max(c).alias(f"__max_{a}"), F.count(c).alias(f"__cnt_{a}")]
    per_order = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)
    flags = []
    for a in ORDER_ATTRIBUTES:
        cnt = F.col(f"__cnt_{a}")
        varies = (F.col(f"__min_{a}") != F.col(f"__max_{a}")) | ((cnt > 0) & (cnt < F.col("lines")))
        flags.append(F.when(varies, F.lit(a)))
    conflicting = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return per_order.select("order_id", "lines", conflicting.alias("conflicting")).where(
        F.size("conflicting") > 0
    )


def postal_code_city_conflicts(lines: DataFrame) -> DataFrame:
    """Postal codes shipped to under two or more city names."""
    per_city = lines.where(F.col("ship_postal_code").isNotNull()).groupBy("ship_postal_code", "ship_city").agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_code = per_city.groupBy("ship_postal_code").agg(
        F.array_sort(F.collect_list("ship_city")).alias("cities"), F.sum("__n").alias("lines")
    )
    return per_code.where(F.size(F.filter("cities", lambda x: x.isNotNull())) >= 2).select(
        "ship_postal_code", F.filter("cities", lambda x: x.isNotNull()).alias("cities"), "lines"
    )


def sku_style_mismatches(lines: DataFrame) -> DataFrame:
    """(sku, style, size) combinations whose SKU does not belong to the style
    and size: missing parts, wrong style prefix or wrong size suffix."""
    sku, style, size = F.col("sku"), F.col("style"), F.col("size")
    missing = sku.isNull() | style.isNull()
    bad_style = ~F.coalesce(sku.startswith(F.concat(style, F.lit("-"))), F.lit(False))
    bad_size = ~F.coalesce(sku.endswith(F.concat(F.lit("-"), size)), F.lit(False))
    reason = F.when(missing, "missing").when(bad_style, "style").when(bad_size, "size")
    per_combo = lines.groupBy("sku", "style", "size").agg(F.count(F.lit(1)).alias("lines"))
    return per_combo.select("sku", "style", "size", "lines", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ------------------------------------------------------ expected-result SQL
#
# DuckDB statements over the input tables and the warehouse's relations
# (``int_sales``, the dimensions and ``fact_sales``) as tables.

STATE_LOOKUP_CONFLICTS_SQL = """SELECT state_code, list(state_name ORDER BY priority) AS names,
       arg_min(state_name, priority) AS chosen_name, count(*) AS rows
FROM state_lookup GROUP BY state_code HAVING count(*) >= 2"""

STATE_NAME_VARIANTS_SQL = """SELECT lower(regexp_replace(ship_state, '^\\s+|\\s+$', '', 'g')) AS normal_form,
       list_sort(list(DISTINCT ship_state)) AS variants, count(*) AS lines
FROM int_sales WHERE ship_state IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ship_state) >= 2"""

DROPPED_DUPLICATE_LINES_SQL = """SELECT "index", order_id, sku, kept_index, status IS NOT DISTINCT FROM kept_status AS same_status
FROM (SELECT *, first_value("index") OVER w AS kept_index, first_value(status) OVER w AS kept_status
      FROM sale_report WINDOW w AS (PARTITION BY order_id, sku ORDER BY "index"))
WHERE "index" <> kept_index"""

SURROGATE_KEY_COLLISIONS_SQL = """SELECT relation, key_value, count(*) AS natural_keys FROM (
    SELECT DISTINCT 'dim_date' AS relation, date_sk AS key_value, CAST(order_date AS VARCHAR) AS a, NULL AS b, NULL AS c FROM dim_date
    UNION ALL SELECT DISTINCT 'dim_product', product_sk, sku, style, size FROM dim_product
    UNION ALL SELECT DISTINCT 'dim_location', location_sk, ship_city, ship_state, CAST(ship_postal_code AS VARCHAR) FROM dim_location
    UNION ALL SELECT DISTINCT 'dim_channel', channel_sk, sales_channel, fulfilment, ship_service_level FROM dim_channel
    UNION ALL SELECT DISTINCT 'dim_order_status', order_status_sk, order_status, courier_status, CAST(is_cancelled AS VARCHAR) FROM dim_order_status
    UNION ALL SELECT DISTINCT 'fact_sales', md5(concat_ws('-', coalesce(order_id, '_dbt_utils_surrogate_key_null_'),
                                                          coalesce(sku, '_dbt_utils_surrogate_key_null_'))),
                              order_id, sku, NULL FROM int_sales
) GROUP BY relation, key_value HAVING count(*) >= 2"""


def _drift_sql(relation: str, keys: list[str], attr: str) -> str:
    member = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    part = ", ".join(keys)
    return f"""SELECT '{relation}' AS relation, [{member}] AS member, '{attr}' AS attribute,
       count(DISTINCT {attr}) + max(CASE WHEN {attr} IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       CAST(arg_min_null({attr}, row_id) AS VARCHAR) AS kept_value
FROM int_sales GROUP BY {part}
HAVING count(DISTINCT {attr}) + max(CASE WHEN {attr} IS NULL THEN 1 ELSE 0 END) >= 2"""


DIMENSION_ATTRIBUTE_DRIFT_SQL = (
    "\nUNION ALL\n".join(
        [
            _drift_sql("dim_product", ["sku", "style", "size"], "asin"),
            _drift_sql("dim_product", ["sku", "style", "size"], "category"),
            _drift_sql("dim_location", ["ship_city", "ship_state", "ship_postal_code"], "ship_country"),
            _drift_sql("dim_channel", ["sales_channel", "fulfilment", "ship_service_level"], "fulfilled_by"),
        ]
    )
)

FACT_MISSING_KEYS_SQL = """SELECT key_column, null_rows,
       CASE WHEN total > 0 THEN null_rows / total ELSE 0.0 END AS null_share
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE date_sk IS NULL) AS date_sk,
             count(*) FILTER (WHERE product_sk IS NULL) AS product_sk,
             count(*) FILTER (WHERE location_sk IS NULL) AS location_sk,
             count(*) FILTER (WHERE channel_sk IS NULL) AS channel_sk,
             count(*) FILTER (WHERE order_status_sk IS NULL) AS order_status_sk
      FROM fact_sales)
UNPIVOT (null_rows FOR key_column IN (date_sk, product_sk, location_sk, channel_sk, order_status_sk))"""

FACT_RECONCILIATION_SQL = """SELECT (SELECT count(*) FROM sale_report) AS raw_rows,
       (SELECT count(*) FROM sale_report) - (SELECT count(*) FROM int_sales) AS dropped_duplicates,
       (SELECT count(*) FROM int_sales) AS clean_lines,
       (SELECT count(*) FROM fact_sales) AS fact_rows,
       (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM int_sales) AS extra_fact_rows,
       (SELECT coalesce(sum(order_value), 0.0) FROM int_sales) AS clean_value,
       (SELECT coalesce(sum(order_value), 0.0) FROM fact_sales) AS fact_value"""


def _varies_sql(col: str) -> str:
    return f"count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END) >= 2"


ORDER_ATTRIBUTE_CONFLICTS_SQL = (
    """SELECT order_id, lines, conflicting FROM (
    SELECT order_id, count(*) AS lines,
           list_filter(["""
    + ", ".join(f"CASE WHEN {_varies_sql(a)} THEN '{a}' END" for a in ORDER_ATTRIBUTES)
    + """], lambda x: x IS NOT NULL) AS conflicting
    FROM int_sales WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE len(conflicting) > 0"""
)

POSTAL_CODE_CITY_CONFLICTS_SQL = """SELECT ship_postal_code, list_sort(list(DISTINCT ship_city)) AS cities, count(*) AS lines
FROM int_sales WHERE ship_postal_code IS NOT NULL GROUP BY ship_postal_code HAVING count(DISTINCT ship_city) >= 2"""

SKU_STYLE_MISMATCHES_SQL = """SELECT sku, style, size, lines, reason FROM (
    SELECT sku, style, size, count(*) AS lines,
           CASE WHEN sku IS NULL OR style IS NULL THEN 'missing'
                WHEN NOT coalesce(starts_with(sku, style || '-'), false) THEN 'style'
                WHEN NOT coalesce(ends_with(sku, '-' || size), false) THEN 'size' END AS reason
    FROM int_sales GROUP BY sku, style, size)
WHERE reason IS NOT NULL"""
