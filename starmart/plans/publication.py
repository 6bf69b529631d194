"""Publishing the warehouse only when every declared check passes.

The newest version of each exported row is judged by itself first.  Rows that
would fail a check in a warehouse of their own are set aside with the checks they
fail.  The star schema is built from the rest, written where no reader sees it,
checked as a whole, and only then published, all tables at once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_parts, surrogate_key
from starmart.operators import failed_checks
from starmart.plans import marts
from starmart.plans.checks import SUITES, quality_report
from starmart.plans.sales import LINE_KEY, clean_rows, clean_sales, stage_sales
from starmart.plans.updates import newest_rows
from starmart.session import materialize
from starmart.sources import TableSet, TableStore

log = logging.getLogger(__name__)

CHECKED_MARTS = "checked_marts"
SET_ASIDE_TABLE = "sale_report_set_aside"
FAILED = "failed_checks"


def judge_rows(raw: DataFrame, states: DataFrame) -> DataFrame:
    """``raw`` with ``failed_checks``: the ids of the declared checks that a
    warehouse built from that row alone would fail.

    In such a warehouse each dimension has one member and nothing repeats, so every
    relation's row follows from the raw row and no aggregation or join of dimensions
    is needed.  A fact key is NULL where a part of the member's key is.
    """

    def judged(df: DataFrame, *relations: str) -> DataFrame:
        suite = [check for relation in relations for check in SUITES[relation]]
        return df.withColumn(FAILED, F.concat(FAILED, failed_checks(suite)))

    start = raw.select("*", F.struct(*raw.columns).alias("raw_row"), F.array().cast("array<string>").alias(FAILED))
    carry = ["raw_row", FAILED]
    staged = judged(stage_sales(judged(start, "sale_report"), carry), "stg_sales")
    lines = judged(clean_rows(staged, states, carry), "int_sales")
    member_keys = {dim.sk: surrogate_key(*dim.keys) for dim in marts.DIMENSIONS.values()}
    members = judged(lines.withColumns({**date_parts("order_date"), **member_keys}), *marts.DIMENSION_ORDER)
    fact_keys = {"fact_sales_sk": surrogate_key(*LINE_KEY)}
    for dim in marts.DIMENSIONS.values():
        missing = F.exists(F.array(*[F.col(k).isNull() for k in dim.keys if k != "courier_status"]), lambda part: part)
        fact_keys[dim.sk] = F.when(~missing, F.col(dim.sk))
    return judged(members.withColumns(fact_keys), "fact_sales").select("raw_row.*", FAILED)


def publish_checked_marts(store: TableStore, raw: DataFrame, feeds: Sequence[DataFrame], states: DataFrame) -> DataFrame:
    """Rebuild the five dimensions and the fact from the export and its re-exports
    (of equally new versions, that of the later feed counts), and publish them
    together if all declared checks pass.

    Returns the published fact; no rows, with the earlier tables left as they were,
    if a check fails.  The rows set aside are stored either way.
    """
    rows = materialize(judge_rows(newest_rows(raw, *feeds), states))
    store.replace(rows.where(F.size(FAILED) > 0), SET_ASIDE_TABLE)
    accepted = rows.where(F.size(FAILED) == 0).drop(FAILED)
    staged = stage_sales(accepted)
    lines = materialize(clean_sales(staged, states))
    tables = TableSet(store, CHECKED_MARTS)
    dims = {name: tables.write(dim, name) for name, dim in marts.build_dimensions(lines, keep=materialize).items()}
    fact = tables.write(marts.fact_sales(lines, dims), "fact_sales")
    report = quality_report({"sale_report": accepted, "stg_sales": staged, "int_sales": lines, **dims, "fact_sales": fact})
    failures = report.where("status = 'fail'").collect()  # one row for each declared check at most
    if failures:
        log.warning("not published: %s", ", ".join(f"{row.check_id} ({row.failures})" for row in failures))
        return fact.limit(0)
    tables.publish()
    return tables.read("fact_sales")
