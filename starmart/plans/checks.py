"""The declared data checks of the sales warehouse (83 in all), and the
source freshness rule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starmart.functions import parse_date
from starmart.operators import check_freshness, run_checks
from starmart.operators.quality import Check, accepted_values, at_least, at_most, not_null, relationship, unique
from starmart.plans.sales import STATUS_CLASSES

ACCEPTED_CURRENCIES = ["INR"]
ACCEPTED_COUNTRIES = ["IN"]
ACCEPTED_SERVICE_LEVELS = ["standard", "expedited"]

SOURCE_CHECKS: list[Check] = [
    *not_null("sale_report", "order_id", "date", "sku"),
    accepted_values("sale_report", "currency", ACCEPTED_CURRENCIES),
    accepted_values("sale_report", "ship_country", ACCEPTED_COUNTRIES, where="ship_country IS NOT NULL"),
]

STG_SALES_CHECKS: list[Check] = not_null("stg_sales", "order_id", "date", "status", "sku")

INT_SALES_CHECKS: list[Check] = [
    *not_null(
        "int_sales",
        "row_id", "order_id", "order_date", "order_status", "quantity", "amount", "order_value",
        "currency", "is_cancelled", "ship_city", "ship_state", "ship_country", "sku", "fulfilment",
        "sales_channel",
    ),
    accepted_values("int_sales", "order_status", STATUS_CLASSES),
    accepted_values("int_sales", "currency", ACCEPTED_CURRENCIES),
    at_least("int_sales", "quantity", 0, "min_0"),
    at_least("int_sales", "amount", 0, "min_0"),
    at_least("int_sales", "order_value", 0, "min_0"),
]

DIM_DATE_CHECKS: list[Check] = [
    *not_null("dim_date", "date_sk", "order_date", "year", "month", "day"),
    *unique("dim_date", "date_sk", "order_date"),
    accepted_values("dim_date", "month", list(range(1, 13))),
    at_least("dim_date", "year", 2000, "min_2000"),
    at_least("dim_date", "day", 1, "min_1"),
    at_most("dim_date", "day", 31, "max_31"),
]

DIM_PRODUCT_CHECKS: list[Check] = [
    *not_null("dim_product", "product_sk", "sku", "style", "category", "size"),
    *unique("dim_product", "product_sk"),
]

DIM_LOCATION_CHECKS: list[Check] = [
    *not_null("dim_location", "location_sk", "ship_city", "ship_state", "ship_country"),
    *unique("dim_location", "location_sk"),
]

DIM_CHANNEL_CHECKS: list[Check] = [
    *not_null("dim_channel", "channel_sk", "sales_channel", "fulfilment", "ship_service_level"),
    *unique("dim_channel", "channel_sk"),
    accepted_values("dim_channel", "ship_service_level", ACCEPTED_SERVICE_LEVELS),
]

DIM_ORDER_STATUS_CHECKS: list[Check] = [
    *not_null("dim_order_status", "order_status_sk", "order_status", "is_cancelled"),
    *unique("dim_order_status", "order_status_sk"),
    accepted_values("dim_order_status", "order_status", STATUS_CLASSES),
]

FACT_SALES_CHECKS: list[Check] = [
    *not_null(
        "fact_sales",
        "fact_sales_sk", "date_sk", "product_sk", "channel_sk", "order_status_sk", "order_id",
        "promotion_id", "b2b", "currency", "order_value", "quantity", "amount",
    ),
    accepted_values("fact_sales", "currency", ACCEPTED_CURRENCIES),
    at_least("fact_sales", "order_value", 0, "min_0"),
    at_least("fact_sales", "quantity", 0, "min_0"),
    at_least("fact_sales", "amount", 0, "min_0"),
    relationship("fact_sales", "date_sk", "dim_date"),
    relationship("fact_sales", "product_sk", "dim_product"),
    relationship("fact_sales", "location_sk", "dim_location"),
    relationship("fact_sales", "channel_sk", "dim_channel"),
    relationship("fact_sales", "order_status_sk", "dim_order_status"),
]

SUITES: dict[str, list[Check]] = {
    "sale_report": SOURCE_CHECKS,
    "stg_sales": STG_SALES_CHECKS,
    "int_sales": INT_SALES_CHECKS,
    "dim_date": DIM_DATE_CHECKS,
    "dim_product": DIM_PRODUCT_CHECKS,
    "dim_location": DIM_LOCATION_CHECKS,
    "dim_channel": DIM_CHANNEL_CHECKS,
    "dim_order_status": DIM_ORDER_STATUS_CHECKS,
    "fact_sales": FACT_SALES_CHECKS,
}

ALL_CHECKS: list[Check] = [c for suite in SUITES.values() for c in suite]

# Freshness thresholds of the raw export, in days.
FRESHNESS_WARN_DAYS = 7
FRESHNESS_ERROR_DAYS = 30


def run_suite(relation: str, tables: dict[str, DataFrame]) -> DataFrame:
    """The report of one relation's declared checks."""
    return run_checks(tables, SUITES[relation])


def quality_report(tables: dict[str, DataFrame], suite: list[Check] | None = None) -> DataFrame:
    """One report row per check of ``suite`` (all 83 declared checks by
    default): table, check id, failures and status.  Failures never stop the
    other checks, and nothing raises."""
    return run_checks(tables, ALL_CHECKS if suite is None else suite)


def source_freshness(raw: DataFrame, as_of: datetime | str) -> DataFrame:
    """Staleness of the raw export from its newest order date."""
    return check_freshness(
        raw, parse_date("date", lenient=True), as_of, FRESHNESS_WARN_DAYS, FRESHNESS_ERROR_DAYS
    )


# ------------------------------------------------------ expected-result SQL


def _sql_literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def check_sql(check: Check) -> str:
    """A one-row SELECT of (check_id, relation, failures) for ``check``."""
    c = check.column
    rel = check.relation
    scope = f" AND ({check.where})" if check.where else ""
    if check.kind == "not_null":
        failures = f"(SELECT count(*) FROM {rel} WHERE {c} IS NULL{scope})"
    elif check.kind == "unique":
        failures = (
            f"(SELECT count(*) FROM (SELECT {c} FROM {rel} WHERE {c} IS NOT NULL{scope} "
            f"GROUP BY {c} HAVING count(*) > 1))"
        )
    elif check.kind == "accepted_values":
        values = ", ".join(_sql_literal(v) for v in check.values)
        failures = f"(SELECT count(DISTINCT {c}) FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}){scope})"
    elif check.kind == "min":
        failures = f"(SELECT count(*) FROM {rel} WHERE {c} < {check.bound}{scope})"
    elif check.kind == "max":
        failures = f"(SELECT count(*) FROM {rel} WHERE {c} > {check.bound}{scope})"
    elif check.kind == "relationships":
        failures = (
            f"(SELECT count(*) FROM {rel} WHERE {c} IS NOT NULL{scope} AND {c} NOT IN "
            f"(SELECT {check.parent_column} FROM {check.parent} WHERE {check.parent_column} IS NOT NULL))"
        )
    else:
        raise ValueError(check.kind)
    return f"SELECT '{check.check_id}' AS check_id, '{rel}' AS relation, {failures} AS failures"


def suite_sql(checks: list[Check]) -> str:
    """The report of ``checks`` over the checked relations as tables."""
    body = "\nUNION ALL\n".join(check_sql(c) for c in checks)
    return f"""SELECT check_id, relation, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({body})"""


CHECK_SOURCE_RULES_SQL = suite_sql(SOURCE_CHECKS)
CHECK_STG_SALES_RULES_SQL = suite_sql(STG_SALES_CHECKS)
CHECK_INT_SALES_RULES_SQL = suite_sql(INT_SALES_CHECKS)
CHECK_DIM_DATE_RULES_SQL = suite_sql(DIM_DATE_CHECKS)
CHECK_DIM_PRODUCT_RULES_SQL = suite_sql(DIM_PRODUCT_CHECKS)
CHECK_DIM_LOCATION_RULES_SQL = suite_sql(DIM_LOCATION_CHECKS)
CHECK_DIM_CHANNEL_RULES_SQL = suite_sql(DIM_CHANNEL_CHECKS)
CHECK_DIM_ORDER_STATUS_RULES_SQL = suite_sql(DIM_ORDER_STATUS_CHECKS)
CHECK_FACT_SALES_RULES_SQL = suite_sql(FACT_SALES_CHECKS)
VALIDATE_SALES_MART_SQL = suite_sql(ALL_CHECKS)

CHECK_SOURCE_FRESHNESS_SQL = """SELECT newest_order_date, age_days,
       CASE WHEN newest_order_date IS NULL OR age_days > 30 THEN 'error'
            WHEN age_days > 7 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT newest_order_date,
             (epoch(TIMESTAMPTZ '2025-07-08 00:00:00+00') - epoch(CAST(newest_order_date AS TIMESTAMP))) / 86400.0
                 AS age_days
      FROM (SELECT max(CAST(try_strptime('20' || substr(date, 7, 2) || '-' || substr(date, 1, 2) || '-' ||
                                         substr(date, 4, 2), '%Y-%m-%d') AS DATE)) AS newest_order_date
            FROM sale_report))"""
