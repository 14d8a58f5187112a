"""Exact quantiles of groups of any size.

Equal values are counted first, before any shuffle, then the counts are spread by
range over all tasks.  Running counts inside each range, plus the sizes of the
ranges before it, give every value its ranks.  So no task holds all values of a
group, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize


def summarize(df: DataFrame, value: str, quantiles: dict[str, float], keys: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys``: n, mean, min and max of ``value``, and a column for each named quantile.

    Quantiles lie between the closest ranks, in proportion.  Nulls do not count; NaN
    is the largest value.  Null keys form a group.
    """
    keys = list(keys)
    counted = materialize(df.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(value).alias("_n"))
                          .repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()))
    names = {k: f"_of_{k}" for k in [*keys, "_range"]}
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy(*names).agg(F.sum("_n").alias("_size")).select(
        *[F.col(k).alias(name) for k, name in names.items()],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), F.sum("_size").over(group).alias("_total"))
    inside = Window.partitionBy(*names).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counted.withColumn("_inside", F.sum("_n").over(inside))
              .join(ranges, [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()])
              .withColumn("_upto", F.col("_before") + F.col("_inside")))

    v = F.col("_value")

    def between_ranks(q: float) -> Column:
        place = F.lit(q) * (F.col("_total") - 1)
        low, high = (F.min(F.when(F.col("_upto") > rank, v)) for rank in (F.floor(place), F.ceil(place)))
        share = F.max(place - F.floor(place))
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n"), (F.sum(v * F.col("_n")) / F.sum(F.when(v.isNotNull(), F.col("_n")))).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        *[between_ranks(q).alias(name) for name, q in quantiles.items()])
