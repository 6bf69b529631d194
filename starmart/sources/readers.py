"""Readers for the warehouse inputs: Parquet tables and CSV exports."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import SCHEMAS

# How exports are written: quotes are doubled, spaces count, and empty fields are empty texts.
CSV_OPTIONS = {
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\0",
}

# A field after its comma, and a line that ends inside a quoted field, whose closing quote is missing.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
FIELD = rf',({_QUOTED}"[^,]*+|[^",][^,]*+|"[\s\S]*+|)'
ENDS_OPEN = rf'^(?:(?:{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+{_QUOTED}\z'


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a Parquet table with an explicit schema, bound by column name.

    Known inputs use their declared schema.  Parquet resolves columns by name,
    so only the declared columns are read (the scan's ``ReadSchema``) and later
    projections prune further.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def snake_case(header: str) -> str:
    """Export header in lower snake case: ``'Order ID'`` -> ``'order_id'``,
    ``'ship-postal-code'`` -> ``'ship_postal_code'``, ``'Unnamed: 22'`` ->
    ``'unnamed_22'``."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    """The fields of CSV files with a header, as text; one task reads a file."""
    return spark.read.options(header=True, **CSV_OPTIONS).csv(path)


def _joined_lines(lines: DataFrame) -> DataFrame:
    """Lines of text files put together to CSV records, each under its first ``line``.

    How a line ends depends on whether it begins inside a quoted field, which only the
    lines before it tell.  So each block of a file is judged for both cases, the blocks'
    few results are followed in order, and then every block knows how it begins."""
    in_order = Window.partitionBy("file", "block").orderBy("line")
    judged = lines.withColumn("ends", F.col("value").rlike(ENDS_OPEN)).withColumn("inside", F.concat(F.lit('"'), "value").rlike(ENDS_OPEN))
    turned = judged.withColumn("turns", F.sum((F.col("ends") & ~F.col("inside")).cast("int")).over(in_order))
    sure = F.when(F.col("ends") == F.col("inside"), F.struct("ends", "turns"))  # either way, it ends alike
    followed = turned.withColumn("sure", F.last(sure, ignorenulls=True).over(in_order))

    def first_lines(df: DataFrame, begins: Column, name: str) -> DataFrame:
        odd = (F.col("turns") - F.coalesce("sure.turns", F.lit(0))) % 2 == 1
        df = df.withColumn(f"{name}_open", F.coalesce("sure.ends", begins) != odd)
        return df.withColumn(name, F.when(~F.coalesce(F.lag(f"{name}_open").over(in_order), begins), F.col("line")))

    both = first_lines(first_lines(followed.drop("value"), F.lit(False), "outside_first"), F.lit(True), "inside_first")
    blocks = both.groupBy("file", "block").agg(
        *[F.struct(F.max_by(f"{c}_open", "line").alias("open"), F.max(c).alias("first")).alias(c) for c in ("outside_first", "inside_first")]
    )
    begun, file = [], None
    for row in sorted(blocks.collect(), key=lambda row: (row.file, row.block)):
        if row.file != file:
            file, is_open, first = row.file, False, None
        begun.append((file, row.block, is_open, first))
        end = row.inside_first if is_open else row.outside_first
        is_open, first = end.open, first if end.first is None else end.first
    starts = lines.sparkSession.createDataFrame(begun, "file string, block long, begins boolean, earlier long")
    known = first_lines(followed.join(F.broadcast(starts), ["file", "block"]), F.col("begins"), "first")
    first = F.coalesce(F.last("first", ignorenulls=True).over(in_order), "earlier")
    parts = known.select(first.alias("line"), F.struct("block", F.col("line").alias("place"), "value").alias("part"))
    return parts.groupBy("line").agg(F.array_join(F.sort_array(F.collect_list("part"))["value"], "\n").alias("value"))


def _text_fields(spark: SparkSession, path: str) -> DataFrame:
    """The fields of CSV files with a header, as text.  Quoted fields may hold
    commas, doubled quotes and line breaks; spaces are kept.

    Many tasks read a large file, each some of its lines.  Only if a quoted field
    holds a line break are lines sent to others, to be put together.  Files whose lines
    end in a bare carriage return can't be divided."""
    names = _whole_files(spark, path).columns
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    filled = ~F.col("value").isin("", "\r")
    files = lines.groupBy("file").agg(
        F.min(F.when(filled & (F.col("block") == 0), F.col("line"))).alias("header"),
        F.bool_or(F.col("value").rlike(ENDS_OPEN)).alias("joined"),
        F.bool_or(F.col("value").rlike(r"\r(?!\z)")).alias("returns"),
    ).collect()
    if any(file.returns for file in files):
        return _whole_files(spark, path)
    records = _joined_lines(lines) if any(file.joined for file in files) else lines
    records = records.where(filled & ~F.col("line").isin([file.header for file in files]))
    text = F.when(F.col("value").endswith("\r"), F.regexp_replace("value", r"\r(?=\n|\z)", "")).otherwise(F.col("value"))
    written = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), 1)
    unquoted = lambda field: F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    fields = F.transform(written, lambda field: F.when(field.rlike(rf'^{_QUOTED}"\z'), unquoted(field)).otherwise(field))
    split = records.select(F.explode(F.array(fields)).alias("fields"))  # so that a record is split once, not for each column
    return split.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)])


def _parsed(text: Column, kind: T.DataType) -> Column:
    """A text's value, or NULL if it is none of the type ``kind``."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        form, value = "(?i)^(true|false)$", text
    elif isinstance(kind, T.IntegralType):
        form, value = r"^[+-]?\d+(\.0*)?$", F.regexp_replace(text, r"\.0*$", "")
    else:
        form, value = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$", text
    return F.when(text.rlike(form), value.try_cast(kind))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a CSV export with a header row: the columns of ``schema``, and
    ``rejected``.

    Columns are bound by header, in lower snake case, never by position; one
    that the file lacks is NULL.  An empty field is NULL.  Whole numbers may end
    in ``.0``, as spreadsheets write them.  A text that is no value of its
    column's type gives NULL and an entry ``column=text`` in ``rejected``, so
    nothing is lost unseen.
    """
    raw = _text_fields(spark, path)
    raw = raw.toDF(*[snake_case(c) for c in raw.columns])
    text = {f.name: F.nullif(F.col(f"`{f.name}`"), F.lit("")) if f.name in raw.columns else F.lit(None).cast("string") for f in schema}
    values = {f.name: _parsed(text[f.name], f.dataType) for f in schema}
    bad = [F.when(text[c].isNotNull() & value.isNull(), F.concat(F.lit(f"{c}="), text[c])) for c, value in values.items()]
    rejected = F.filter(F.array(*bad), lambda x: x.isNotNull())
    return raw.select(*[value.alias(c) for c, value in values.items()], rejected.alias("rejected"))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a small two-column lookup file with a header: ``state_code``,
    ``state_name``, exactly as written, and ``priority``, an entry's place in
    the file, where the header is 1."""
    raw = _whole_files(spark, path).toDF("state_code", "state_name").coalesce(1)
    return raw.withColumn("priority", (F.monotonically_increasing_id() + 2).cast("int"))
