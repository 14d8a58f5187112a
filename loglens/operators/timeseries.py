"""Volume series: bucketing, gap filling, rolling z-scores, heat maps, forecasts.

Raw rows are first reduced to per-bucket counts (a partial + final hash
aggregate); windows then run over the bucketed series, whose length is bounded
by span / bucket, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from loglens.operators import grouped

# Upper bound on generated buckets when filling gaps (about 19 years of minutes).
MAX_BUCKETS = 10_000_000


def epoch_s(ts="timestamp") -> "F.Column":
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(c) / 1_000_000


def timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("timestamp").isNotNull())


def bucket_counts(rows: DataFrame, bucket_s, ts: str = "timestamp", keys: tuple = ()) -> DataFrame:
    """Counts per epoch-aligned bucket (``bucket_s`` is an int or a column), gaps filled with 0.

    Output: keys..., bucket (epoch seconds of the bucket start), count.
    """
    b = F.lit(bucket_s) if isinstance(bucket_s, int) else bucket_s
    with_b = rows.withColumn("_bs", b.cast("long")).withColumn(
        "bucket", F.floor(F.unix_seconds(F.col(ts)) / F.col("_bs")).cast("long") * F.col("_bs"))
    counts = with_b.groupBy(*keys, "bucket", "_bs").agg(F.count(F.lit(1)).alias("count"))
    bounds = counts.groupBy(*keys, "_bs").agg(F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"))
    guarded = bounds.withColumn("_n", (F.col("_hi") - F.col("_lo")) / F.col("_bs") + 1).withColumn(
        "_hi", F.when(F.col("_n") <= MAX_BUCKETS, F.col("_hi"))
                .otherwise(F.raise_error(F.lit("too many buckets to fill"))).cast("long"))
    grid = guarded.select(*keys, "_bs", F.explode(F.sequence("_lo", "_hi", "_bs")).alias("bucket"))
    return (grid.join(counts, [*keys, "_bs", "bucket"], "left")
            .select(*keys, "bucket", "_bs", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def span_stats(rows: DataFrame) -> DataFrame:
    return rows.agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")).withColumn(
        "_span_s", epoch_s("_last") - epoch_s("_first"))


def adaptive_bucket(rows: DataFrame, rule) -> DataFrame:
    """Rows with a ``_bucket_s`` column chosen from the one-row span of the data."""
    stats = span_stats(rows).select(rule(F.col("_span_s")).alias("_bucket_s"))
    return rows.crossJoin(F.broadcast(stats))


def occupied_zscores(counts: DataFrame, bucket_s: int = 60, keys: tuple = ()) -> DataFrame:
    """``counts`` with ``z``, the distance from the mean of the trailing 60 buckets, themselves included, in deviations.

    Missing buckets count 0 but are not made: the window's length is known from its
    times.  So no gap is too long.
    """
    by_time = (Window.partitionBy(*keys) if keys else Window).orderBy("bucket")
    trailing = by_time.rangeBetween(-59 * bucket_s, 0)
    first = F.min("bucket").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    sums = counts.withColumns({"_n": F.least(F.lit(60), (F.col("bucket") - first) / bucket_s + 1).cast("long"),
                               "_sum": F.sum("count").over(trailing), "_squares": F.sum(F.col("count") * F.col("count")).over(trailing)})
    # n (n - 1) times the variance, in whole numbers
    spread = F.col("_n") * F.col("_squares") - F.col("_sum") * F.col("_sum")
    deviation = F.sqrt(spread / (F.col("_n") * (F.col("_n") - 1)))
    z = F.when((F.col("_n") > 1) & (spread > 0), (F.col("count") - F.col("_sum") / F.col("_n")) / deviation)
    return sums.withColumn("z", z).drop("_n", "_sum", "_squares")


def volume_anomalies(view: DataFrame, z_threshold: float = 3.0, bucket_s: int = 60) -> DataFrame:
    """Buckets far above the mean of the trailing 60; an empty one never lies above a mean."""
    counts = timed(view).groupBy((F.floor(F.unix_seconds("timestamp") / bucket_s) * bucket_s).cast("long").alias("bucket")).count()
    return (occupied_zscores(counts, bucket_s).filter(F.col("z") > z_threshold)
            .select(F.timestamp_seconds("bucket").alias("bucket_start"), "count", "z"))


def timeline_bucket(span_s) -> "F.Column":
    return F.when(span_s < 3600, 60).when(span_s < 86400, 300).otherwise(3600)


def volume_timeline(view: DataFrame) -> DataFrame:
    rows = adaptive_bucket(timed(view), timeline_bucket)
    series = bucket_counts(rows, F.col("_bucket_s"))
    return series.select(F.timestamp_seconds("bucket").alias("bucket_start"), "count")


def activity_heatmap(view: DataFrame) -> DataFrame:
    rows = timed(view)
    stats = span_stats(rows).select((F.col("_span_s") <= 86400).alias("_short"))
    with_flag = rows.crossJoin(F.broadcast(stats))
    short = F.col("_short")
    return (with_flag.select(
        F.when(~short, F.to_date("timestamp")).alias("day"),
        F.hour("timestamp").alias("hour"),
        F.when(short, F.minute("timestamp")).alias("minute"))
        .groupBy("day", "hour", "minute").agg(F.count(F.lit(1)).alias("count")))


def decimate(series: DataFrame, target: int = 500, order: str = "bucket_start") -> DataFrame:
    """Every k-th point, k = floor(n / target), when the series has more than ``target`` points."""
    w = Window.orderBy(order)
    numbered = series.withColumn("_rn", F.row_number().over(w))
    n = series.agg(F.count(F.lit(1)).alias("_n"))
    k = F.when(F.col("_n") > target, F.floor(F.col("_n") / target)).otherwise(1)
    return (numbered.crossJoin(F.broadcast(n))
            .filter(((F.col("_rn") - 1) % k) == 0).drop("_rn", "_n"))


def forecast_bucket(span_s) -> "F.Column":
    return F.when(span_s < 60, 1).when(span_s < 300, 10).otherwise(60)


def linear_fit(view: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bucketed history and its least-squares line count = a + b * t (t in epoch seconds).

    t is centred on the first bucket before fitting so that the slope does
    not lose precision on large epoch values.
    """
    rows = adaptive_bucket(timed(view), forecast_bucket)
    series = bucket_counts(rows, F.col("_bucket_s"))
    fit = series.agg(
        F.count(F.lit(1)).alias("_buckets"),
        F.min("bucket").alias("_t0"),
        F.max("bucket").alias("_tmax"),
        F.first("_bs").alias("_bs"),
    )
    centred = series.crossJoin(F.broadcast(fit)).withColumn("_x", (F.col("bucket") - F.col("_t0")).cast("double"))
    coef = centred.agg(F.regr_slope("count", "_x").alias("slope"),
                       F.regr_intercept("count", "_x").alias("_a0"))
    params = fit.crossJoin(coef).filter(F.col("_buckets") >= 2)
    return series, params


def trend_label(slope) -> "F.Column":
    return F.when(slope > 0.05, "rising").when(slope < -0.05, "falling").otherwise("stable")


def forecast_linear(view: DataFrame, periods: int = 60) -> DataFrame:
    series, params = linear_fit(view)
    p = F.broadcast(params)
    history = series.crossJoin(p).select(
        F.col("bucket"), F.lit("history").alias("kind"), F.col("count").cast("double").alias("value"),
        "slope")
    future = params.select(
        F.explode(F.sequence(F.col("_tmax") + F.col("_bs"), F.col("_tmax") + F.col("_bs") * periods,
                             F.col("_bs"))).alias("bucket"), "_t0", "_a0", "slope")
    forecast = future.select(
        "bucket", F.lit("forecast").alias("kind"),
        F.greatest(F.lit(0.0), F.col("_a0") + F.col("slope") * (F.col("bucket") - F.col("_t0"))).alias("value"),
        "slope")
    return (history.unionByName(forecast)
            .select(F.timestamp_seconds("bucket").alias("bucket_start"), "kind", "value",
                    trend_label(F.col("slope")).alias("trend"), "slope"))


def forecast_kpis(forecast: DataFrame) -> DataFrame:
    return forecast.agg(
        F.max_by(F.when(F.col("kind") == "history", F.col("value")),
                 F.when(F.col("kind") == "history", F.col("bucket_start"))).alias("last_history"),
        F.max_by(F.when(F.col("kind") == "forecast", F.col("value")),
                 F.when(F.col("kind") == "forecast", F.col("bucket_start"))).alias("last_forecast"),
        F.first("trend").alias("trend"),
        F.first("slope").alias("_slope"),
    ).filter(F.col("trend").isNotNull()).select(
        "last_history", "last_forecast", (F.col("last_forecast") - F.col("last_history")).alias("delta"),
        "trend", (F.abs("_slope") > 0.1).alias("slope_warning"))


def periodicity_bucket(span_s) -> "F.Column":
    return F.when(span_s < 300, 5).otherwise(60)


PERIOD_SCHEMA = T.StructType([T.StructField("period_min", T.DoubleType()),
                              T.StructField("strength", T.DoubleType())])


def periodicity(view: DataFrame) -> DataFrame:
    """Up to three dominant periods (minutes) of the bucketed volume, by spectral peaks.

    The transform needs the whole series, so it runs as one grouped pandas
    function over the bucketed counts (length bounded by span / bucket).
    """
    rows = adaptive_bucket(timed(view), periodicity_bucket)
    series = bucket_counts(rows, F.col("_bucket_s")).withColumn("_series", F.lit(1))
    def one_series(pdf):
        return grouped.spectral_peaks(pdf)

    return series.groupBy("_series").applyInPandas(one_series, PERIOD_SCHEMA)


HW_SCHEMA = T.StructType([
    T.StructField("bucket_start", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def forecast_holt_winters(view: DataFrame) -> DataFrame:
    """Per-minute volume history, in-sample fit and a 60-minute Holt-Winters forecast.

    The smoothing recursion is sequential over the bucketed series (bounded
    by span / minute), so it runs as one grouped pandas function per series.
    """
    series = bucket_counts(timed(view), 60).withColumn("_series", F.lit(1))

    def one_series(pdf):
        return grouped.holt_winters_group(pdf)

    return series.groupBy("_series").applyInPandas(one_series, HW_SCHEMA)
