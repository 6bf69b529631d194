"""Later re-exports of the sales export: upserts, point-in-time views,
version history and feed diagnostics.

A *version* of an order line (identified by its ``index``) is either its row
in the initial export or a row of a later export file.  For each line the
newest version wins: any re-export beats the initial row, and among
re-exports the latest ``exported_at`` wins, then the greater ``export_file``.
Rows with equal ``(export_file, index)`` are identical repeated deliveries
and count once.  Picking the newest version is order-independent and
idempotent, so applying the same exports twice, or in another order, gives
the same lines.

:class:`SalesLineStore` keeps the cleaned versions of every line, delivery by
delivery.  The de-duplicated cleaned lines (lowest index per ``(order_id,
sku)``) are read through :meth:`SalesLineStore.lines`.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import instant, parse_date, utc_date
from starmart.operators import latest_version, version_history, without_ids
from starmart.plans.sales import (
    CLEAN_COLUMNS,
    clean_rows,
    clean_sales,
    dedup_lines,
    stage_sales,
    status_class,
)
from starmart.sources import RAW_SALES_COLUMNS, TableStore

# Version ordering columns carried next to each row: the source (0 for the
# initial export, 1 for a re-export), the export instant and the export file.
SOURCE = "version_source"
VERSION_COLUMNS = [SOURCE, "exported_at", "export_file"]


def _newest_first() -> list[Column]:
    return [F.col(SOURCE).desc(), F.col("exported_at").desc(), F.col("export_file").desc()]


def _oldest_first() -> list[Column]:
    return [F.col(SOURCE).asc(), F.col("exported_at").asc(), F.col("export_file").asc()]


def base_versions(raw: DataFrame) -> DataFrame:
    """Initial-export rows as versions (source 0, no export instant or file)."""
    return raw.select(
        *RAW_SALES_COLUMNS,
        F.lit(0).alias(SOURCE),
        F.lit(None).cast("timestamp").alias("exported_at"),
        F.lit(None).cast("string").alias("export_file"),
    )


def update_versions(updates: DataFrame) -> DataFrame:
    """Re-export rows as versions (source 1)."""
    return updates.select(*RAW_SALES_COLUMNS, F.lit(1).alias(SOURCE), "exported_at", "export_file")


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each line (by index)."""
    return latest_version(versions, ["index"], _newest_first())


def newest_rows(raw: DataFrame, *feeds: DataFrame) -> DataFrame:
    """The newest version of every raw row, in the export's layout.  Of equally
    new ones, that of the later feed counts.

    A re-export beats the initial row, whose index is unique, so only the
    re-exports are ordered."""
    versions = [update_versions(feed).withColumn("feed", F.lit(number)) for number, feed in enumerate(feeds)]
    newest = latest_version(reduce(DataFrame.unionByName, versions), ["index"], [*_newest_first(), F.col("feed").desc()])
    restated = reduce(DataFrame.unionByName, [feed.select("index") for feed in feeds])
    return without_ids(raw.select(*RAW_SALES_COLUMNS), restated, "index").unionByName(newest.select(*RAW_SALES_COLUMNS))


def merge_sales_updates(raw: DataFrame, updates: DataFrame, states: DataFrame) -> DataFrame:
    """Cleaned lines after applying the re-exports: newest version per line,
    then cleaned exactly as the initial export is (including keeping the
    lowest index per ``(order_id, sku)``)."""
    return clean_sales(stage_sales(newest_rows(raw, updates)), states)


def sales_as_of(raw: DataFrame, updates: DataFrame, states: DataFrame, as_of: datetime | str) -> DataFrame:
    """Cleaned lines using only re-exports made up to ``as_of`` (inclusive)."""
    return merge_sales_updates(raw, updates.where(F.col("exported_at") <= instant(as_of)), states)


def new_lines_from_exports(merged: DataFrame, raw: DataFrame) -> DataFrame:
    """Merged cleaned lines whose index is absent from the initial export."""
    known = raw.select(F.col("index").alias("row_id"))
    return merged.join(known, "row_id", "left_anti").select(
        "row_id", "order_id", "order_date", "order_status", "sku", "quantity", "amount",
        "order_value", "ship_state", "is_cancelled",
    )


def _distinct_deliveries(updates: DataFrame) -> DataFrame:
    """One row per ``(export_file, index)``: repeated deliveries are identical."""
    return updates.dropDuplicates(["export_file", "index"])


def _restated_versions(raw: DataFrame, updates: DataFrame, cols: list[str]) -> DataFrame:
    """Versions of every line present in the re-exports: its initial row (if
    any) and each distinct re-export row."""
    deliveries = _distinct_deliveries(updates)
    touched = deliveries.select("index").distinct()
    base = raw.join(touched, "index", "left_semi")
    return base_versions(base).select(*cols, *VERSION_COLUMNS).unionByName(
        update_versions(deliveries).select(*cols, *VERSION_COLUMNS)
    )


def line_status_changes(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Per re-exported line: number of versions, first and latest status
    class, whether it changed, and whether the line was in the initial export."""
    versions = _restated_versions(raw, updates, ["index", "status"])
    order = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    per_line = versions.groupBy("index").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("status", order).alias("__first"),
        F.max_by("status", order).alias("__latest"),
        F.bool_or(F.col(SOURCE) == 0).alias("in_base"),
    )
    first = status_class("__first")
    latest = status_class("__latest")
    return per_line.select(
        "index",
        "versions",
        first.alias("first_status"),
        latest.alias("latest_status"),
        (first != latest).alias("changed"),
        "in_base",
    )


def line_status_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Full version history of each re-exported line with validity intervals:
    the initial row is valid from the first load (NULL), each later version
    closes the previous one."""
    versions = _restated_versions(raw, updates, ["index", "status", "courier_status", "qty"])
    history = version_history(versions, ["index"], _oldest_first(), "exported_at")
    return history.select(
        "index",
        F.col("version").cast("int"),
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        "is_current",
        "status",
        "courier_status",
        "qty",
    )


def _status_steps(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """For every line, the first version of each unbroken run of one status
    class, with the columns of that version."""
    cols = ["index", "date", "status", "ship_service_level", "fulfilment", *VERSION_COLUMNS]
    versions = base_versions(raw).select(*cols).unionByName(update_versions(_distinct_deliveries(updates)).select(*cols))
    in_order = Window.partitionBy("index").orderBy(*_oldest_first())
    classed = versions.withColumn("order_status", status_class("status"))
    before = classed.withColumn("__before", F.lag("order_status").over(in_order))
    starts = before.where(~F.col("__before").eqNullSafe(F.col("order_status")))
    return starts.select(
        "index",
        F.row_number().over(in_order).alias("step"),
        "order_status",
        F.col("exported_at").alias("entered_at"),
        F.lead("exported_at").over(in_order).alias("left_at"),
        F.datediff(utc_date("exported_at"), parse_date("date", lenient=True)).alias("days_from_order"),
        F.lower("ship_service_level").alias("ship_service_level"),
        F.lower("fulfilment").alias("fulfilment"),
    )


def line_version_timeline(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The steps of every order line through the status classes: when each was
    entered and left, and how many days after the order.  A class that is left
    and entered again is a new step; the initial export has no instant."""
    return _status_steps(raw, updates).drop("ship_service_level", "fulfilment")


def line_status_paths(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The sequences of status classes that order lines pass through: how many
    lines took each, the average days from order to its last step, and whether
    goods went out again after a return.

    Most lines are never restated.  Their path is the one class that they have, so
    they are counted as they are read, and only the others are put in order."""
    restated = updates.select("index").distinct()
    single = raw.join(restated, "index", "left_anti").groupBy(F.array(status_class("status")).alias("path")).agg(
        F.count("*").alias("lines"), F.lit(None).cast("long").alias("days"), F.lit(0).cast("long").alias("dated")
    )
    steps = _status_steps(raw.join(restated, "index", "left_semi"), updates).select("index", F.struct("step", "order_status", "days_from_order").alias("step"))
    lines = steps.groupBy("index").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    last = F.element_at("steps", -1)["days_from_order"]
    several = lines.groupBy(F.col("steps.order_status").alias("path")).agg(
        F.count("*").alias("lines"), F.sum(last).alias("days"), F.count(last).alias("dated")
    )
    paths = single.unionByName(several).groupBy("path").agg(*[F.sum(c).alias(c) for c in ("lines", "days", "dated")])
    returned = F.array_position("path", "returned").cast("int")
    after = F.slice("path", returned + 1, F.size("path"))
    again = (returned > 0) & F.arrays_overlap(after, F.array(F.lit("shipped"), F.lit("delivered")))
    return paths.select("path", "lines", F.try_divide("days", "dated").alias("average_days"), again.alias("shipped_again"))


def delivery_days_by_service_level(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Days from order to first delivery, per service level and fulfilment type.
    Lines that the initial export has as delivered say nothing of the time it took."""
    delivered = _status_steps(raw, updates).where("order_status = 'delivered'")
    values = F.struct("days_from_order", "ship_service_level", "fulfilment")
    first = delivered.groupBy("index").agg(F.min_by(values, "step").alias("first")).select("first.*")
    return first.where("days_from_order is not null").groupBy("ship_service_level", "fulfilment").agg(
        F.count("*").alias("lines"),
        F.avg("days_from_order").alias("average_days"),
        F.median("days_from_order").alias("median_days"),
        F.max("days_from_order").alias("longest_days"),
    )


def late_export_rows(updates: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Re-export rows exported more than ``max_lag_days`` whole days after
    their order date (UTC calendar dates); repeated deliveries count once."""
    dated = _distinct_deliveries(updates.where(F.col("date").isNotNull())).select(
        "export_file", "index", parse_date("date", lenient=True).alias("order_date"), "exported_at"
    )
    lag = F.datediff(utc_date("exported_at"), F.col("order_date"))
    return dated.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > max_lag_days)


def export_lag_by_file(updates: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Per export file: rows delivered, distinct lines, and the smallest,
    largest and average lag in whole days from order date to the UTC export
    date over its distinct deliveries with a date, plus how many of those
    exceed ``max_lag_days``.  Shows which files carry late rows, to tune the
    lateness bound of the streams."""
    per_file = updates.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("index").alias("lines")
    )
    dated = _distinct_deliveries(updates).select(
        "export_file",
        F.datediff(utc_date("exported_at"), parse_date("date", lenient=True)).alias("lag"),
    ).where(F.col("lag").isNotNull())
    lags = dated.groupBy("export_file").agg(
        F.min("lag").cast("int").alias("min_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.avg("lag").alias("avg_lag_days"),
        F.count_if(F.col("lag") > max_lag_days).alias("late_rows"),
    )
    return per_file.join(lags, "export_file", "left").select(
        "export_file", "rows", "lines", "min_lag_days", "max_lag_days", "avg_lag_days",
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def repeated_export_deliveries(updates: DataFrame) -> DataFrame:
    """``(export_file, index)`` pairs delivered more than once, and whether all
    their copies are identical (NULL equal to NULL)."""
    whole_row = F.struct(*[F.col(c) for c in updates.columns])
    per_pair = updates.groupBy("export_file", "index").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("__variants")
    )
    return per_pair.where(F.col("copies") >= 2).select(
        "export_file", "index", "copies", (F.col("__variants") == 1).alias("identical")
    )


def export_volume_by_day(updates: DataFrame, raw: DataFrame) -> DataFrame:
    """Daily volume of the re-export feed (UTC export day): files, rows,
    distinct lines, restated lines (present in the initial export) and new
    lines."""
    known = raw.select("index", F.lit(True).alias("__known"))
    tagged = updates.select("export_file", "exported_at", "index").join(known, "index", "left")
    in_base = F.coalesce(F.col("__known"), F.lit(False))
    return tagged.groupBy(utc_date("exported_at").alias("export_day")).agg(
        F.count_distinct("export_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("index").alias("lines"),
        F.count_distinct(F.when(in_base, F.col("index"))).alias("restated_lines"),
        F.count_distinct(F.when(~in_base, F.col("index"))).alias("new_lines"),
    )


class SalesLineStore:
    """Cleaned versions of every order line, stored by the delivery they came with.

    Each delivery -- the initial export, a batch of re-exports -- is a folder of
    its own and is never changed by a later one; the newest version of a line
    wins when the lines are read.  A delivery counts once its write has ended,
    so a stop at any point leaves the lines as they were, and writing it again
    under the same name replaces what the first attempt left.
    """

    TABLE = "sales_lines"
    INITIAL = "initial"

    def __init__(self, store: TableStore, states: DataFrame, name: str = TABLE, namespace: str | None = None):
        self.store = store
        self.states = states
        self.name = name
        self.namespace = namespace

    def _write(self, versions: DataFrame, delivery: str) -> None:
        staged = stage_sales(versions, carry=VERSION_COLUMNS)
        cleaned = clean_rows(staged, self.states, carry=VERSION_COLUMNS)
        cleaned.write.mode("overwrite").parquet(f"{self.store.path(self.name, self.namespace)}/{delivery}")

    def progress(self) -> str:
        """Where a stream into these lines records how far it is."""
        return self.store.progress(self.name, self.namespace)

    def is_initialized(self) -> bool:
        return self.INITIAL in self.store.complete_parts(self.name, self.namespace)

    def initialize(self, raw: DataFrame) -> None:
        """Store the lines of the initial export, whose index is unique."""
        self._write(base_versions(raw), self.INITIAL)

    def apply(self, updates: DataFrame, delivery: str) -> None:
        """Add a batch of re-export rows (raw layout plus ``export_file`` and
        ``exported_at``) as ``delivery``.  Rows that other deliveries hold too,
        in any order, change nothing."""
        self._write(newest_versions(update_versions(updates)), delivery)

    def rows(self) -> DataFrame:
        """The newest stored version of every line.  Only re-exported lines are
        compared; the rest of the initial export is passed on as it is."""
        folder = self.store.path(self.name, self.namespace)
        later = [f"{folder}/{d}" for d in self.store.complete_parts(self.name, self.namespace) if d != self.INITIAL]
        initial = self.store.spark.read.parquet(f"{folder}/{self.INITIAL}")
        if not later:
            return initial
        restated = self.store.spark.read.parquet(*later)
        newest = latest_version(restated, ["row_id"], _newest_first())
        return without_ids(initial, restated, "row_id").unionByName(newest)

    def lines(self) -> DataFrame:
        """The cleaned lines: lowest index per ``(order_id, sku)``."""
        return dedup_lines(self.rows()).select(*CLEAN_COLUMNS)


# ------------------------------------------------------ expected-result SQL

_VERSIONS_SQL = """WITH deliveries AS (SELECT DISTINCT ON (export_file, "index") * FROM sale_report_updates),
versions AS (
    SELECT "index", status, courier_status, qty, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS exported_at,
           CAST(NULL AS VARCHAR) AS export_file
    FROM sale_report WHERE "index" IN (SELECT "index" FROM deliveries)
    UNION ALL
    SELECT "index", status, courier_status, qty, 1, exported_at, export_file FROM deliveries
),
ordered AS (
    SELECT *, row_number() OVER w AS v, count(*) OVER (PARTITION BY "index") AS n,
           lead(exported_at) OVER w AS next_from
    FROM versions WINDOW w AS (PARTITION BY "index" ORDER BY src, exported_at, export_file)
)
"""

LINE_STATUS_HISTORY_SQL = _VERSIONS_SQL + """SELECT "index", CAST(v AS INT) AS version, exported_at AS valid_from,
       next_from AS valid_to, v = n AS is_current, status, courier_status, qty
FROM ordered"""

LATE_EXPORT_ROWS_SQL = """SELECT DISTINCT export_file, "index", order_date, exported_at,
       CAST(CAST(timezone('UTC', exported_at) AS DATE) - order_date AS INT) AS lag_days
FROM (SELECT *, CAST(try_strptime('20' || substr(date, 7, 2) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2),
                                  '%Y-%m-%d') AS DATE) AS order_date
      FROM sale_report_updates WHERE date IS NOT NULL)
WHERE CAST(timezone('UTC', exported_at) AS DATE) - order_date > 30"""

EXPORT_LAG_BY_FILE_SQL = """WITH lags AS (
    SELECT export_file,
           CAST(timezone('UTC', exported_at) AS DATE)
             - CAST(try_strptime('20' || substr(date, 7, 2) || '-' || substr(date, 1, 2) || '-' || substr(date, 4, 2),
                                 '%Y-%m-%d') AS DATE) AS lag
    FROM (SELECT DISTINCT ON (export_file, "index") * FROM sale_report_updates)
)
SELECT f.export_file, f.rows, f.lines, CAST(l.min_lag AS INT) AS min_lag_days, CAST(l.max_lag AS INT) AS max_lag_days,
       l.avg_lag AS avg_lag_days, coalesce(l.late_rows, 0) AS late_rows
FROM (SELECT export_file, count(*) AS rows, count(DISTINCT "index") AS lines FROM sale_report_updates GROUP BY 1) f
LEFT JOIN (SELECT export_file, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag,
                  count(*) FILTER (WHERE lag > 30) AS late_rows
           FROM lags WHERE lag IS NOT NULL GROUP BY 1) l ON f.export_file = l.export_file"""

REPEATED_EXPORT_DELIVERIES_SQL = """SELECT c.export_file, c."index", c.copies, d.variants = 1 AS identical
FROM (SELECT export_file, "index", count(*) AS copies FROM sale_report_updates GROUP BY 1, 2 HAVING count(*) >= 2) c
JOIN (SELECT export_file, "index", count(*) AS variants
      FROM (SELECT DISTINCT * FROM sale_report_updates) GROUP BY 1, 2) d
  ON c.export_file = d.export_file AND c."index" = d."index\""""

EXPORT_VOLUME_BY_DAY_SQL = """SELECT CAST(timezone('UTC', u.exported_at) AS DATE) AS export_day,
       count(DISTINCT u.export_file) AS files, count(*) AS rows, count(DISTINCT u."index") AS lines,
       count(DISTINCT u."index") FILTER (WHERE s."index" IS NOT NULL) AS restated_lines,
       count(DISTINCT u."index") FILTER (WHERE s."index" IS NULL) AS new_lines
FROM sale_report_updates u LEFT JOIN (SELECT "index" FROM sale_report) s ON u."index" = s."index"
GROUP BY 1"""
