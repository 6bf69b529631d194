"""Inputs and outputs: declared schemas, table and CSV readers, the table store."""

from starmart.sources.readers import read_csv, read_lookup_csv, read_table, snake_case, table_path
from starmart.sources.schemas import (
    RAW_SALES_COLUMNS,
    RAW_SALES_SCHEMA,
    STATE_LOOKUP_SCHEMA,
    UPDATES_SCHEMA,
)
from starmart.sources.store import (
    DEFAULT_NAMESPACE,
    TableStore,
    clean_namespace,
    describe_table,
    divide_shuffles,
    files_state,
    preview,
    publish_view,
    replace_table,
    scan_table,
)
from starmart.sources.table_set import TableSet

__all__ = [
    "DEFAULT_NAMESPACE",
    "RAW_SALES_COLUMNS",
    "RAW_SALES_SCHEMA",
    "STATE_LOOKUP_SCHEMA",
    "TableSet",
    "TableStore",
    "UPDATES_SCHEMA",
    "clean_namespace",
    "describe_table",
    "divide_shuffles",
    "files_state",
    "read_lookup_csv",
    "preview",
    "publish_view",
    "read_csv",
    "read_table",
    "replace_table",
    "scan_table",
    "snake_case",
    "table_path",
]
