"""Analytical reports over the cleaned sales lines.

Every report is one aggregation (partial aggregation in each map task, one
shuffle on the report's keys) plus, where a report needs it, a window
partitioned by a report key or a scalar subquery for a grand total.  Nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import is_weekend, month_text, quarter_label, split_codes, week_start
from starmart.operators import (
    approx_distinct_by,
    approx_quantiles_by,
    dense_revenue_rank,
    frequent_values,
    ratio,
    share_of_total,
    share_within,
    top_k,
    top_k_per_group,
)

# Status classes of lines that left the warehouse.
DISPATCHED_CLASSES = ["shipped", "delivered", "returned", "exception"]


def _lines() -> F.Column:
    return F.count(F.lit(1)).alias("lines")


def _orders() -> F.Column:
    return F.count_distinct(F.col("order_id")).alias("orders")


def _revenue(name: str = "revenue") -> F.Column:
    return F.sum("order_value").alias(name)


def daily_sales_summary(lines: DataFrame) -> DataFrame:
    """Per order date (NULL is one row): orders, lines, units, revenue and
    cancelled lines."""
    return lines.groupBy("order_date").agg(
        _orders(),
        _lines(),
        F.sum("quantity").alias("units"),
        _revenue(),
        F.count_if(F.col("is_cancelled")).alias("cancelled_lines"),
    )


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per 'YYYY-MM' month and category."""
    return lines.groupBy(month_text("order_date").alias("month"), "category").agg(
        _lines(), F.sum("quantity").alias("units"), _revenue()
    )


def revenue_by_state(lines: DataFrame) -> DataFrame:
    """Lines, orders, revenue and share of total revenue per resolved state."""
    per_state = lines.groupBy("ship_state").agg(_lines(), _orders(), _revenue())
    return share_of_total(per_state, "revenue", "revenue_share")


def top_skus_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest revenue (ties by SKU ascending)."""
    per_sku = lines.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        _revenue(), F.sum("quantity").alias("units"), _lines()
    )
    best = top_k(per_sku, [F.col("revenue").desc(), F.col("sku").asc()], k)
    return best.select(F.col("rank").cast("int"), "sku", "revenue", "units", "lines")


def cancellation_rate_by_channel(lines: DataFrame) -> DataFrame:
    """Share of cancelled lines per channel, fulfilment and service level."""
    agg = lines.groupBy("sales_channel", "fulfilment", "ship_service_level").agg(
        _lines(), F.count_if(F.col("is_cancelled")).alias("cancelled_lines")
    )
    return agg.withColumn("cancel_rate", ratio(F.col("cancelled_lines"), F.col("lines")))


def return_rate_by_category(lines: DataFrame) -> DataFrame:
    """Share of dispatched lines that came back, per category."""
    status = F.col("order_status")
    agg = lines.groupBy("category").agg(
        F.count_if(status.isin(*DISPATCHED_CLASSES)).alias("dispatched_lines"),
        F.count_if(status == "returned").alias("returned_lines"),
    )
    return agg.withColumn("return_rate", ratio(F.col("returned_lines"), F.col("dispatched_lines")))


def b2b_share_by_month(lines: DataFrame) -> DataFrame:
    """Business lines and revenue and their revenue share, per month.  A NULL
    business flag counts as not business."""
    b2b = F.coalesce(F.col("b2b"), F.lit(False))
    agg = lines.groupBy(month_text("order_date").alias("month")).agg(
        _lines(),
        F.count_if(b2b).alias("b2b_lines"),
        _revenue(),
        F.coalesce(F.sum(F.when(b2b, F.col("order_value"))), F.lit(0.0)).alias("b2b_revenue"),
    )
    return agg.withColumn("b2b_revenue_share", ratio(F.col("b2b_revenue"), F.col("revenue")))


def promotion_usage(lines: DataFrame, none_value: str = "unknown") -> DataFrame:
    """Lines, orders and revenue per individual promotion code.

    Lists are split at every comma, codes trimmed, empty codes dropped and a
    code repeated within one line counted once.  Long lists count fully.
    """
    codes = lines.where(F.col("promotion_id") != none_value).select(
        F.explode(split_codes("promotion_id")).alias("promotion_code"), "order_id", "order_value"
    )
    return codes.groupBy("promotion_code").agg(_lines(), _orders(), _revenue())


def top_cities_by_state(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with most orders per state (then lines, then city)."""
    per_city = lines.groupBy("ship_state", "ship_city").agg(_orders(), _lines())
    ranked = top_k_per_group(
        per_city,
        ["ship_state"],
        [F.col("orders").desc(), F.col("lines").desc(), F.col("ship_city").asc()],
        k,
    )
    return ranked.select("ship_state", F.col("rank").cast("int"), "ship_city", "orders", "lines")


def weekday_weekend_sales(lines: DataFrame) -> DataFrame:
    """Lines, revenue and average line value of weekdays vs weekends (a NULL
    date is a row of its own)."""
    day_type = F.when(is_weekend("order_date"), "weekend").when(
        F.col("order_date").isNotNull(), "weekday"
    )
    agg = lines.groupBy(day_type.alias("day_type")).agg(_lines(), _revenue())
    return agg.withColumn("avg_line_value", F.col("revenue") / F.col("lines"))


def quarter_sales_summary(lines: DataFrame) -> DataFrame:
    """Orders, lines and revenue per calendar year and quarter label."""
    return lines.groupBy(
        F.year("order_date").cast("bigint").alias("year"), quarter_label("order_date").alias("quarter_label")
    ).agg(_orders(), _lines(), _revenue())


def service_level_mix(lines: DataFrame) -> DataFrame:
    """Lines per service level within each fulfilment type, with shares."""
    agg = lines.groupBy("fulfilment", "ship_service_level").agg(_lines())
    return share_within(agg, "lines", ["fulfilment"], "share")


def fulfilment_status_mix(lines: DataFrame) -> DataFrame:
    """Status-class distribution per fulfilment type."""
    agg = lines.groupBy("fulfilment", "order_status").agg(_lines(), _revenue())
    return share_within(agg, "lines", ["fulfilment"], "share").select(
        "fulfilment", "order_status", "lines", "share", "revenue"
    )


def size_mix_by_category(lines: DataFrame) -> DataFrame:
    """Units per size within each category, with each size's unit share."""
    agg = lines.groupBy("category", "size").agg(F.sum("quantity").alias("units"))
    return share_within(agg, "units", ["category"], "unit_share")


def order_basket_stats(lines: DataFrame) -> DataFrame:
    """One row per order: lines, distinct SKUs, units, total, any cancelled
    line and the earliest order date.

    Cleaned lines are unique per ``(order_id, sku)``, so within one order the
    non-NULL SKUs are already distinct and a plain count gives the distinct
    count without a second shuffle.
    """
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            _lines(),
            F.count("sku").alias("distinct_skus"),
            F.sum("quantity").alias("units"),
            F.sum("order_value").alias("order_total"),
            F.bool_or(F.col("is_cancelled")).alias("any_cancelled"),
            F.min("order_date").alias("order_date"),
        )
    )


def top_postal_codes(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` postal codes with most orders (then lines, then code)."""
    per_code = lines.where(F.col("ship_postal_code").isNotNull()).groupBy("ship_postal_code").agg(
        _orders(), _lines(), _revenue()
    )
    best = top_k(
        per_code,
        [F.col("orders").desc(), F.col("lines").desc(), F.col("ship_postal_code").asc()],
        k,
    )
    return best.select(F.col("rank").cast("int"), "ship_postal_code", "orders", "lines", "revenue")


def weekly_revenue_change(lines: DataFrame) -> DataFrame:
    """Revenue per week (weeks start Monday) with the previous week's revenue
    and the change.  The previous week is matched by date, so a week without
    lines gives NULL rather than an older week."""
    weeks = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(week_start("order_date").alias("week_start"))
        .agg(_revenue(), _lines())
    )
    prev = weeks.select(
        F.date_add("week_start", 7).alias("__next_week"), F.col("revenue").alias("prev_revenue")
    )
    joined = weeks.join(prev, weeks["week_start"] == prev["__next_week"], "left")
    return joined.select(
        "week_start",
        "revenue",
        "lines",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("change"),
    )


def running_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue with the running total from the start of its year."""
    months = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_text("order_date").alias("month"))
        .agg(_revenue(), _lines())
    )
    w = (
        Window.partitionBy(F.substring("month", 1, 4))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return months.withColumn("ytd_revenue", F.sum("revenue").over(w))


def category_rank_by_state(lines: DataFrame) -> DataFrame:
    """Categories ranked by revenue within each state (ties share a rank)."""
    agg = lines.groupBy("ship_state", "category").agg(_revenue(), _lines())
    ranked = dense_revenue_rank(agg, ["ship_state"], "revenue")
    return ranked.select("ship_state", "category", "revenue", "lines", F.col("rank").cast("int"))


def status_courier_funnel(lines: DataFrame) -> DataFrame:
    """Lines per status class and courier status, with shares of all lines."""
    agg = lines.groupBy("order_status", "courier_status").agg(_lines())
    return share_of_total(agg, "lines", "share")


def zero_value_lines(lines: DataFrame) -> DataFrame:
    """Non-cancelled lines with a zero line value, and why."""
    q0 = F.col("quantity") == 0
    a0 = F.col("amount") == 0
    reason = F.when(q0 & a0, "both").when(q0, "quantity").otherwise("amount")
    return lines.where(~F.col("is_cancelled") & (F.col("order_value") == 0)).select(
        "row_id", "order_id", "sku", "order_status", reason.alias("reason")
    )


def approx_distinct_orders_by_state(lines: DataFrame) -> DataFrame:
    """Estimated distinct orders per state (HyperLogLog++), exact line counts."""
    return approx_distinct_by(lines, ["ship_state"], "order_id", "est_orders")


def approx_distinct_skus_by_month(lines: DataFrame) -> DataFrame:
    """Estimated distinct SKUs sold per month over non-cancelled lines."""
    sold = lines.where(~F.col("is_cancelled")).withColumn("month", month_text("order_date"))
    return approx_distinct_by(sold, ["month"], "sku", "est_skus")


def approx_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile line value per category
    over non-cancelled lines."""
    sold = lines.where(~F.col("is_cancelled"))
    return approx_quantiles_by(sold, ["category"], "order_value", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def frequent_skus(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs carrying at least ``min_share`` of all lines, with counts."""
    return frequent_values(lines, "sku", min_share, "est_lines", "share")


# ------------------------------------------------------ expected-result SQL
#
# DuckDB statements of what each report returns, over the cleaned lines as a
# table named ``int_sales``.

MONTH_SQL = "strftime(order_date, '%Y-%m')"

DAILY_SALES_SUMMARY_SQL = """SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(order_value) AS revenue,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_lines
FROM int_sales GROUP BY order_date"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""SELECT {MONTH_SQL} AS month, category, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(order_value) AS revenue
FROM int_sales GROUP BY 1, 2"""

REVENUE_BY_STATE_SQL = """SELECT ship_state, lines, orders, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS revenue_share
FROM (SELECT ship_state, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(order_value) AS revenue
      FROM int_sales GROUP BY ship_state)"""

TOP_SKUS_BY_REVENUE_SQL = """SELECT CAST(rank AS INT) AS rank, sku, revenue, units, lines FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC, sku ASC) AS rank, *
    FROM (SELECT sku, sum(order_value) AS revenue, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
          FROM int_sales WHERE sku IS NOT NULL GROUP BY sku))
WHERE rank <= 10"""

CANCELLATION_RATE_BY_CHANNEL_SQL = """SELECT sales_channel, fulfilment, ship_service_level, count(*) AS lines,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_lines,
       (count(*) FILTER (WHERE is_cancelled)) / count(*) AS cancel_rate
FROM int_sales GROUP BY 1, 2, 3"""

RETURN_RATE_BY_CATEGORY_SQL = """SELECT category, dispatched_lines, returned_lines,
       CASE WHEN dispatched_lines > 0 THEN returned_lines / dispatched_lines END AS return_rate
FROM (SELECT category,
             count(*) FILTER (WHERE order_status IN ('shipped', 'delivered', 'returned', 'exception')) AS dispatched_lines,
             count(*) FILTER (WHERE order_status = 'returned') AS returned_lines
      FROM int_sales GROUP BY category)"""

B2B_SHARE_BY_MONTH_SQL = f"""SELECT month, lines, b2b_lines, revenue, b2b_revenue,
       CASE WHEN revenue <> 0 THEN b2b_revenue / revenue END AS b2b_revenue_share
FROM (SELECT {MONTH_SQL} AS month, count(*) AS lines, count(*) FILTER (WHERE b2b) AS b2b_lines,
             sum(order_value) AS revenue, coalesce(sum(order_value) FILTER (WHERE b2b), 0.0) AS b2b_revenue
      FROM int_sales GROUP BY 1)"""

PROMOTION_USAGE_SQL = """SELECT promotion_code, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(order_value) AS revenue
FROM (SELECT order_id, order_value,
             unnest(list_distinct(list_filter(list_transform(string_split(promotion_id, ','), lambda x: trim(x)),
                                              lambda x: x <> ''))) AS promotion_code
      FROM int_sales WHERE promotion_id <> 'unknown')
GROUP BY promotion_code"""

TOP_CITIES_BY_STATE_SQL = """SELECT ship_state, CAST(rank AS INT) AS rank, ship_city, orders, lines FROM (
    SELECT *, row_number() OVER (PARTITION BY ship_state ORDER BY orders DESC, lines DESC, ship_city ASC) AS rank
    FROM (SELECT ship_state, ship_city, count(DISTINCT order_id) AS orders, count(*) AS lines
          FROM int_sales GROUP BY 1, 2))
WHERE rank <= 3"""

WEEKDAY_WEEKEND_SALES_SQL = """SELECT day_type, count(*) AS lines, sum(order_value) AS revenue,
       sum(order_value) / count(*) AS avg_line_value
FROM (SELECT *, CASE WHEN order_date IS NULL THEN NULL
                     WHEN dayofweek(order_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type
      FROM int_sales)
GROUP BY day_type"""

QUARTER_SALES_SUMMARY_SQL = """SELECT CAST(year(order_date) AS BIGINT) AS year,
       coalesce('Q' || CAST(quarter(order_date) AS VARCHAR), 'Q4') AS quarter_label,
       count(DISTINCT order_id) AS orders, count(*) AS lines, sum(order_value) AS revenue
FROM int_sales GROUP BY 1, 2"""

SERVICE_LEVEL_MIX_SQL = """SELECT fulfilment, ship_service_level, lines,
       lines / sum(lines) OVER (PARTITION BY fulfilment) AS share
FROM (SELECT fulfilment, ship_service_level, count(*) AS lines FROM int_sales GROUP BY 1, 2)"""

FULFILMENT_STATUS_MIX_SQL = """SELECT fulfilment, order_status, lines,
       lines / sum(lines) OVER (PARTITION BY fulfilment) AS share, revenue
FROM (SELECT fulfilment, order_status, count(*) AS lines, sum(order_value) AS revenue
      FROM int_sales GROUP BY 1, 2)"""

SIZE_MIX_BY_CATEGORY_SQL = """SELECT category, size, units,
       CASE WHEN sum(units) OVER (PARTITION BY category) <> 0
            THEN units / sum(units) OVER (PARTITION BY category) END AS unit_share
FROM (SELECT category, size, CAST(sum(quantity) AS BIGINT) AS units FROM int_sales GROUP BY 1, 2)"""

ORDER_BASKET_STATS_SQL = """SELECT order_id, count(*) AS lines, count(DISTINCT sku) AS distinct_skus,
       CAST(sum(quantity) AS BIGINT) AS units, sum(order_value) AS order_total,
       bool_or(is_cancelled) AS any_cancelled, min(order_date) AS order_date
FROM int_sales WHERE order_id IS NOT NULL GROUP BY order_id"""

TOP_POSTAL_CODES_SQL = """SELECT CAST(rank AS INT) AS rank, ship_postal_code, orders, lines, revenue FROM (
    SELECT row_number() OVER (ORDER BY orders DESC, lines DESC, ship_postal_code ASC) AS rank, *
    FROM (SELECT ship_postal_code, count(DISTINCT order_id) AS orders, count(*) AS lines,
                 sum(order_value) AS revenue
          FROM int_sales WHERE ship_postal_code IS NOT NULL GROUP BY 1))
WHERE rank <= 20"""

WEEKLY_REVENUE_CHANGE_SQL = """WITH weeks AS (
    SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(order_value) AS revenue,
           count(*) AS lines
    FROM int_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT w.week_start, w.revenue, w.lines, p.revenue AS prev_revenue, w.revenue - p.revenue AS change
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - INTERVAL 7 DAY"""

RUNNING_MONTHLY_REVENUE_SQL = f"""SELECT month, revenue, lines,
       sum(revenue) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM (SELECT {MONTH_SQL} AS month, sum(order_value) AS revenue, count(*) AS lines
      FROM int_sales WHERE order_date IS NOT NULL GROUP BY 1)"""

CATEGORY_RANK_BY_STATE_SQL = """SELECT ship_state, category, revenue, lines,
       CAST(rank() OVER (PARTITION BY ship_state ORDER BY revenue DESC) AS INT) AS rank
FROM (SELECT ship_state, category, sum(order_value) AS revenue, count(*) AS lines FROM int_sales GROUP BY 1, 2)"""

STATUS_COURIER_FUNNEL_SQL = """SELECT order_status, courier_status, lines, lines / sum(lines) OVER () AS share
FROM (SELECT order_status, courier_status, count(*) AS lines FROM int_sales GROUP BY 1, 2)"""

ZERO_VALUE_LINES_SQL = """SELECT row_id, order_id, sku, order_status,
       CASE WHEN quantity = 0 AND amount = 0 THEN 'both' WHEN quantity = 0 THEN 'quantity' ELSE 'amount' END AS reason
FROM int_sales WHERE NOT is_cancelled AND order_value = 0"""

# Exact counterparts of the estimating reports: tests check the estimates
# against these within the allowed error.
EXACT_DISTINCT_ORDERS_BY_STATE_SQL = """SELECT ship_state, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM int_sales GROUP BY ship_state"""

EXACT_DISTINCT_SKUS_BY_MONTH_SQL = f"""SELECT {MONTH_SQL} AS month, count(DISTINCT sku) AS skus, count(*) AS lines
FROM int_sales WHERE NOT is_cancelled GROUP BY 1"""

SKU_LINE_COUNTS_SQL = """SELECT sku, count(*) AS lines, sum(count(*)) OVER () AS total
FROM int_sales GROUP BY sku"""

CATEGORY_ORDER_VALUES_SQL = """SELECT category, list(order_value ORDER BY order_value) AS values_sorted
FROM int_sales WHERE NOT is_cancelled GROUP BY category"""
