"""History of dimension attributes across successive warehouse builds.

Each build's dimensions are compared with the current rows of the history:
a member whose carried attributes changed, or that disappeared, has its
current row closed at the build instant; a new or changed member gets a new
current row.  Closed rows never change again, so the history only grows.
Members are matched by their natural keys (NULL parts equal each other), since
two members may share a hash key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import attach_valid_version
from starmart.plans import marts

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("member_sk", T.StringType()),
        T.StructField("member", T.ArrayType(T.StringType())),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def dimension_members(dims: dict[str, DataFrame]) -> DataFrame:
    """Every member of every dimension: relation, key, natural key parts as
    text, and carried attributes as a name-to-text map."""
    parts = []
    for name in marts.DIMENSION_ORDER:
        dim = marts.DIMENSIONS[name]
        attrs = (
            F.map_from_arrays(
                F.array(*[F.lit(a) for a in dim.attrs]),
                F.array(*[F.col(a).cast("string") for a in dim.attrs]),
            )
            if dim.attrs
            else F.create_map().cast("map<string,string>")
        )
        parts.append(
            dims[name].select(
                F.lit(name).alias("relation"),
                F.col(dim.sk).alias("member_sk"),
                F.array(*[F.col(k).cast("string") for k in dim.keys]).alias("member"),
                attrs.alias("attributes"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def snapshot(history: DataFrame, members: DataFrame, built_at: Column) -> DataFrame:
    """The history after one more build whose members are ``members``."""
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    old = current.alias("o")
    new = members.alias("n")
    joined = old.join(
        new,
        (F.col("o.relation") == F.col("n.relation")) & (F.col("o.member") == F.col("n.member")),
        "full_outer",
    )
    same = F.col("o.member_sk").isNotNull() & F.col("n.member_sk").isNotNull() & (
        F.to_json(F.col("o.attributes")) == F.to_json(F.col("n.attributes"))
    )
    kept = joined.where(same).select("o.*")
    ended = joined.where(F.col("o.member_sk").isNotNull() & ~same).select(
        "o.relation", "o.member_sk", "o.member", "o.attributes", "o.valid_from",
        built_at.alias("valid_to"), F.lit(False).alias("is_current"),
    )
    started = joined.where(F.col("n.member_sk").isNotNull() & ~same).select(
        "n.relation", "n.member_sk", "n.member", "n.attributes",
        built_at.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(started)


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def fact_sales_as_ordered(lines: DataFrame, history: DataFrame, keep=None) -> DataFrame:
    """Sales lines with the attributes that their product, destination and channel
    had on the order date, at midnight UTC, and the number of that version.

    A later build closes versions and adds new ones, but changes no line ordered
    before it.  A line whose member had no valid version keeps NULLs.  ``keep`` is
    applied to lines that are read several times, as those of a large history are.
    """
    dims = {"product_version": marts.PRODUCT, "location_version": marts.LOCATION, "channel_version": marts.CHANNEL}
    keys = [k for dim in dims.values() for k in dim.keys]
    fact = lines.select("row_id", "order_date", "order_value", *keys)
    ordered_at = F.timestamp_seconds(F.unix_date("order_date").cast("long") * 86_400)
    for version, dim in dims.items():
        members = history.where(F.col("relation") == dim.name).select(
            *[F.get("member", F.lit(i)).cast(lines.schema[k].dataType).alias(k) for i, k in enumerate(dim.keys)],
            *[F.col("attributes")[a].alias(a) for a in dim.attrs],
            "valid_from",
            "valid_to",
        )
        fact = attach_valid_version(fact, members, dim.keys, ordered_at, version, dim.attrs, keep).drop(*dim.keys)
    return fact
