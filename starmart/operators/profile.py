"""Profiles of all columns of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """For each column of ``df``: ``nulls``, ``distinct_values``, ``folded_values``
    (of texts, once case and surrounding spaces are ignored, else NULL),
    ``top_rows`` and ``top_value``, the most frequent value.

    The table is read once.  Each row becomes a row for each of its values, and
    these are counted step by step: values, then values by their folded form,
    then columns.  Every step adds up within a task before anything moves, so
    neither a dominant value nor a column gathers in one place.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    # Adding zero makes one value of 0.0 and -0.0, which are equal but print differently.
    real = [f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    values = df.select(*[(F.col(c) + F.lit(0.0) if c in real else F.col(c)).cast("string").alias(c) for c in df.columns])
    counted = values.unpivot([], df.columns, "column_name", "value").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    is_text = F.col("column_name").isin(texts)
    folded = F.when(is_text, F.trim(F.lower("value"))).otherwise(F.col("value"))
    top = F.max(F.when(F.col("value").isNotNull(), F.struct("n", "value"))).alias("top")
    nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls")
    forms = counted.groupBy("column_name", folded.alias("form")).agg(nulls, F.count("value").alias("spellings"), top)
    found = forms.groupBy("column_name").agg(
        F.sum("nulls").alias("nulls"), F.sum("spellings").alias("distinct_values"), F.count("form").alias("forms"), F.max("top").alias("top")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")  # an empty table has no values
    zero = F.lit(0).cast("long")
    return names.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce("nulls", zero).alias("nulls"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.when(is_text, F.coalesce("forms", zero)).alias("folded_values"),
        F.coalesce("top.n", zero).alias("top_rows"),
        F.col("top.value").alias("top_value"),
    )
