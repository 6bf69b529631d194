"""The cleaning pipeline and the star schema on hand-derived golden rows."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.operators import check_freshness
from starmart.plans import checks
from starmart.functions import parse_date
from tests.rows import GOLDEN_ROWS, raw_frame, with_changes


def _failures(report, check_id):
    return {r.check_id: r.failures for r in report.collect()}[check_id]


def test_missing_order_id_fails(spark):
    rows = [with_changes(r, order_id=None) if r[0] == 3 else r for r in GOLDEN_ROWS]
    report = checks.run_suite("sale_report", {"sale_report": raw_frame(spark, rows)})
    assert _failures(report, "sale_report.order_id.not_null") == 1


def test_bad_currency_counts_values(spark):
    rows = [with_changes(r, currency="USD") if r[0] in (3, 5) else r for r in GOLDEN_ROWS]
    report = checks.run_suite("sale_report", {"sale_report": raw_frame(spark, rows)})
    assert _failures(report, "sale_report.currency.accepted_values") == 1


def test_scoped_country_check(spark):
    rows = [with_changes(r, ship_country="US") if r[0] == 0 else r for r in GOLDEN_ROWS]
    report = checks.run_suite("sale_report", {"sale_report": raw_frame(spark, rows)})
    assert _failures(report, "sale_report.ship_country.accepted_values") == 1


@pytest.mark.parametrize(
    "as_of, status", [("2022-10-10T00:00:00Z", "pass"), ("2022-10-11T00:00:00Z", "warn"), ("2022-11-03T00:00:00Z", "error")]
)
def test_freshness(spark, as_of, status):
    result = checks.source_freshness(raw_frame(spark), as_of).first()
    assert result.newest_order_date == dt.date(2022, 10, 3)
    assert result.status == status


def test_freshness_of_empty_table_is_error(spark):
    empty = raw_frame(spark, [])
    assert check_freshness(empty, parse_date("date"), "2022-10-10T00:00:00Z").first().status == "error"
