"""Several stored tables that are replaced together or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import TableStore

_FOLDERS = ("set_a", "set_b")


class TableSet:
    """Tables that readers always see from one and the same run.

    New tables are written to a folder that no reader uses, where they can be
    checked.  A stored table of one row, named like the set, says which folder is
    published; :meth:`publish` replaces that row.  A run that stops before leaves
    the published tables as they were, and the next run writes over what it left.
    One writer at a time.
    """

    def __init__(self, store: TableStore, name: str, namespace: str | None = None):
        self.store = store
        self.name = name
        self.namespace = namespace

    def _published(self) -> str | None:
        if not self.store.exists(self.name, self.namespace):
            return None
        return self.store.read(self.name, self.namespace).first()["folder"]

    def _draft(self) -> str:
        first, second = _FOLDERS
        return second if self._published() == first else first

    def _path(self, folder: str, table: str) -> str:
        return f"{self.store.path(f'{self.name}_{folder}', self.namespace)}/{table}"

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table of the next publication, and return the stored rows."""
        path = self._path(self._draft(), table)
        df.write.mode("overwrite").parquet(path)
        return self.store.spark.read.parquet(path)

    def publish(self) -> None:
        """Let readers see the tables written since the last publication."""
        row = self.store.spark.range(1).select(F.lit(self._draft()).alias("folder"))
        self.store.replace(row, self.name, self.namespace, register=False)

    def read(self, table: str) -> DataFrame:
        """A published table."""
        folder = self._published()
        if folder is None:
            raise LookupError(f"{self.name} has not been published")
        return self.store.spark.read.parquet(self._path(folder, table))
