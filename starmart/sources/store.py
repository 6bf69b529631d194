"""The table store: named views, stored tables and load checks.

Stored tables are Parquet folders under ``<root>/<namespace>/<name>``, where
``root`` defaults to the session's warehouse folder (shared storage on a
cluster).  Each is also registered in the session catalog as an external
table ``namespace.name``, so SQL users can query it by name.

A write replaces a table in full.  The new rows go to a folder beside the old
ones, and the table is whichever of its two folders was completed last.  A write
that fails leaves the old rows as they are, and a table can be computed from
itself.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.session import warehouse_root

DEFAULT_NAMESPACE = "default"
_VERSIONS = ("version_a", "version_b")
#: Of a compressed table, what one task of a shuffle handles.
PARTITION_BYTES = 4 * 2**20
#: Up to which size adaptive execution merges partitions.  Ids and keys take many times as
#: much memory when they are sorted as they do when they are sent.
MERGED_BYTES = 8 * 2**20


def clean_namespace(namespace: str | None) -> str:
    """Trim a caller-given namespace; a missing or blank one means the default.

    The trimmed name is used as given, with no prefix added.
    """
    if namespace is None:
        return DEFAULT_NAMESPACE
    trimmed = namespace.strip()
    return trimmed or DEFAULT_NAMESPACE


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result without storing it (a session temporary view)."""
    df.createOrReplaceTempView(name)
    return df


class TableStore:
    """Stored tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def path(self, name: str, namespace: str | None = None) -> str:
        return os.path.join(self.root, clean_namespace(namespace), name)

    def _complete(self, name: str, namespace: str | None) -> list[str]:
        """Names of the folders in a table's whose writes have ended, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name, namespace))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        marks = files.globStatus(path.suffix("/*/_SUCCESS")) or []
        return [mark.getPath().getParent().getName() for mark in sorted(marks, key=lambda mark: mark.getModificationTime())]

    def _current(self, name: str, namespace: str | None) -> str:
        """The folder with a table's rows."""
        versions = [part for part in self._complete(name, namespace) if part in _VERSIONS]
        return os.path.join(self.path(name, namespace), *versions[-1:])

    def exists(self, name: str, namespace: str | None = None) -> bool:
        try:
            self.read(name, namespace).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, namespace: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self._current(name, namespace))

    def progress(self, name: str, namespace: str | None = None) -> str:
        """Where a stream that fills a table records how far it is: inside the
        table's folder, so that neither is ever there without the other."""
        return os.path.join(self.path(name, namespace), "_progress")

    def _register(self, name: str, namespace: str | None, partitioned: bool) -> None:
        ns = clean_namespace(namespace)
        qualified = f"`{ns}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        self.spark.catalog.createTable(qualified, path=self._current(name, namespace), source="parquet")
        if partitioned:
            self.spark.catalog.recoverPartitions(qualified)

    def replace(
        self,
        df: DataFrame,
        name: str,
        namespace: str | None = None,
        partition_by: list[str] | None = None,
        register: bool = True,
    ) -> DataFrame:
        """Replace table ``name`` in full with ``df``, which may be computed from
        the table itself, and return the stored rows."""
        first, second = _VERSIONS
        target = second if self._current(name, namespace).endswith(first) else first
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(self.path(name, namespace), target))
        if register:
            self._register(name, namespace, bool(partition_by))
        return self.read(name, namespace)

    def complete_parts(self, name: str, namespace: str | None = None) -> list[str]:
        """Folders of a table whose parts are written apart, as far as their
        writes have ended."""
        return sorted(self._complete(name, namespace))


def _files(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return target, files, files.getContentSummary(target)


def divide_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles begin with a partition for every :data:`PARTITION_BYTES` of the
    files at ``path``, if that is more than the session's setting, so that a task's
    share doesn't grow with the table.  Adaptive execution merges small partitions, but
    none beyond :data:`MERGED_BYTES` unless the session has a size of its own, however
    many partitions shuffles begin with."""
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    wanted = _files(spark, path)[2].getLength() // PARTITION_BYTES
    if wanted > int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(setting, str(wanted))
    merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(merged, None) is None:
        spark.conf.set(merged, str(MERGED_BYTES))


def files_state(spark: SparkSession, path: str) -> str:
    """A text that changes when the files at ``path`` do: their number, size and time."""
    target, files, total = _files(spark, path)
    return f"{total.getFileCount()}/{total.getLength()}/{files.getFileStatus(target).getModificationTime()}"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A named table or view of the session catalog (a stored table,
    ``namespace.table``, or a view published with :func:`publish_view`)."""
    return spark.table(name)


def replace_table(df: DataFrame, name: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Replace table ``name`` in full under ``namespace`` (trimmed; blank means
    the default) and return the stored rows."""
    return TableStore(df.sparkSession, root).replace(df, name, namespace)


def describe_table(df: DataFrame) -> DataFrame:
    """Column names, lower-case type names and 1-based positions of ``df``."""
    rows = [
        (field.name, field.dataType.simpleString(), pos)
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("position", T.IntegerType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows as a load check; ordered first when ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
