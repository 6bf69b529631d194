"""Alerts for order lines that stay pending or in transit for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.sales import status_class
from starmart.sources import TableStore
from starmart.streaming.exports import start_stream

ALERTS_TABLE = "line_status_batches"
#: Status classes in which a line can be stuck.
WAITING = ("pending", "shipped")
LIMIT_HOURS = 30 * 24


def stuck_lines(versions: DataFrame, limit_hours: int = LIMIT_HOURS) -> DataFrame:
    """``index, entered_at, order_status, order_id, alert_at`` for every unbroken
    run of versions with one waiting class that lasts longer than the limit.

    ``versions`` has ``index``, ``exported_at``, ``export_file``, ``order_status``
    and ``order_id``; repeated deliveries don't matter.  A run lasts until the
    line's next class, the last one until the newest instant of all lines.
    """
    versions = versions.dropDuplicates(["index", "exported_at", "export_file"])
    in_order = Window.partitionBy("index").orderBy("exported_at", "export_file")
    before = F.lag("order_status").over(in_order)
    runs = versions.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("order_status")))
    newest = versions.agg(F.max("exported_at")).scalar()
    left_at = F.coalesce(F.lead("exported_at").over(in_order), newest)
    alert_at = F.col("exported_at") + F.make_dt_interval(hours=F.lit(limit_hours))
    timed = runs.select("index", F.col("exported_at").alias("entered_at"), "order_status", "order_id", alert_at.alias("alert_at"), left_at.alias("left_at"))
    return timed.where(F.col("order_status").isin(*WAITING) & (F.col("left_at") > F.col("alert_at"))).drop("left_at")


class StuckLineMonitor:
    """Collects the status of re-exported lines as they stream in.

    Export rows arrive out of order, so a line that looks stuck may turn out to
    have moved on in time.  Each batch therefore stores its versions under its own
    number, which a replay replaces, and the alerts are those of all versions: each
    once, whatever the batches were and wherever the stream was stopped.
    """

    def __init__(self, store: TableStore, table: str = ALERTS_TABLE):
        self.store = store
        self.table = table

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        versions = batch.select("index", "exported_at", "export_file", status_class("status").alias("order_status"), "order_id")
        versions.distinct().write.mode("overwrite").parquet(f"{self.store.path(self.table)}/batch={batch_id}")

    def start(self, feed: DataFrame, available_now: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
        return start_stream(feed.writeStream.foreachBatch(self.apply_batch), self.store.progress(self.table), available_now, trigger_seconds)

    def alerts(self, limit_hours: int = LIMIT_HOURS) -> DataFrame:
        return stuck_lines(self.store.read(self.table), limit_hours)
