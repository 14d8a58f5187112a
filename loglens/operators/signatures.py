"""Message patterns, incidents, rare rows and period comparison.

Grouping by signature uses hash aggregation with map-side partial
aggregation, so a signature that holds a large share of the rows is combined
on every mapper before the shuffle.  Totals reach rows through a one-row
aggregate joined by broadcast, never through an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions import patterns as P
from loglens.functions import text as X


def row_total(df: DataFrame, name: str = "_total") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def with_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(totals))


def rare_rows(enriched: DataFrame, threshold: float = 0.01, width: int = 100) -> DataFrame:
    """Rows whose number-masked signature holds less than ``threshold`` of all rows.

    The total is the sum of the per-signature counts (a one-row aggregate of
    the small count table), so the rows are scanned for counting only once.
    At most ``1 / threshold`` signatures are frequent, however many rows there
    are, so these are broadcast and their rows dropped; no row is shuffled.
    """
    with_sig = enriched.withColumn("_sig", X.number_signature("message", width))
    counts = with_sig.groupBy("_sig").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    frequent = (with_total(counts, total)
                .filter(F.col("_n") >= F.lit(threshold) * F.col("_total")).select("_sig"))
    return with_sig.join(F.broadcast(frequent), "_sig", "left_anti").drop("_sig")


def log_patterns(enriched: DataFrame, width: int = 200) -> DataFrame:
    """One row per masked pattern of timed rows: count, first/last seen, earliest example, sources, share.

    One aggregation over all rows: timed rows give the pattern facts, and
    every row counts toward the total the share is taken of.
    """
    timed = F.col("timestamp").isNotNull()
    rows = enriched.withColumn("signature", X.pattern_signature("message", width))
    order = F.when(timed, F.struct("timestamp", "message_id"))
    grouped = rows.groupBy("signature").agg(
        F.count_if(timed).alias("count"),
        F.count(F.lit(1)).alias("_all"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min_by(F.struct("message", "log_level"), order).alias("_first"),
        F.array_sort(F.collect_set(F.when(timed, F.col("source")))).alias("sources"),
    )
    total = grouped.agg(F.sum("_all").alias("_total"))
    return (with_total(grouped.filter(F.col("count") > 0), total)
            .select("signature", "count", "first_seen", "last_seen",
                    F.col("_first.message").alias("example_message"),
                    F.col("_first.log_level").alias("log_level"), "sources",
                    (F.lit(100.0) * F.col("count") / F.col("_total")).alias("percent")))


def incident_groups(enriched: DataFrame, width: int = 150, max_sources: int = 3) -> DataFrame:
    """Error rows grouped by signature; rows that only read like errors are used when no row has an error level.

    Both groupings come from one aggregation keyed by (kind, signature); the
    kind actually reported is chosen from the small grouped table.
    """
    timed = enriched.filter(F.col("timestamp").isNotNull())
    is_err = F.col("log_level").isin(P.CRITICAL_LEVELS)
    reads_like = F.coalesce(F.col("message").rlike(P.INCIDENT_FALLBACK), F.lit(False))
    kinds = F.filter(F.array(F.when(is_err, F.lit("level")), F.when(reads_like, F.lit("text"))),
                     lambda k: k.isNotNull())
    rows = (timed.withColumn("signature", X.error_signature("message", width))
            .select("*", F.explode(kinds).alias("_kind")))
    grouped = rows.groupBy("_kind", "signature").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min_by("message", F.struct("timestamp", "message_id")).alias("example_message"),
        F.slice(F.array_sort(F.collect_set("source")), 1, max_sources).alias("sources"),
    )
    has_level = grouped.agg(F.max(F.col("_kind") == "level").alias("_has_level"))
    chosen = with_total(grouped, has_level).filter(
        F.col("_kind") == F.when(F.coalesce("_has_level", F.lit(False)), "level").otherwise("text"))
    return chosen.select("signature", "count", "first_seen", "last_seen", "example_message", "sources")


def error_rows_by_period(enriched: DataFrame, split) -> DataFrame:
    """Error/Fail rows tagged with period 'main' (at or after split) or 'ref' (before)."""
    return (enriched.filter(F.col("timestamp").isNotNull() & F.col("log_level").isin(P.ERROR_LEVELS))
            .withColumn("period", F.when(F.col("timestamp") >= split, "main").otherwise("ref"))
            .withColumn("signature", X.error_signature("message", None)))


def signature_periods(errors: DataFrame) -> DataFrame:
    """Per signature: whether it occurs in main and in ref."""
    return errors.groupBy("signature").agg(
        F.max(F.col("period") == "main").alias("in_main"),
        F.max(F.col("period") == "ref").alias("in_ref"))


def new_signatures(errors: DataFrame) -> DataFrame:
    return signature_periods(errors).filter("in_main AND NOT in_ref").select("signature")


def common_signatures(errors: DataFrame) -> DataFrame:
    return signature_periods(errors).filter("in_main AND in_ref").select("signature")


def regression_report(errors: DataFrame) -> DataFrame:
    main = errors.filter(F.col("period") == "main")
    per_sig = main.groupBy("signature").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("timestamp").alias("first_seen"),
        F.min_by("message", F.struct("timestamp", "message_id")).alias("example_message"))
    return per_sig.join(new_signatures(errors), "signature", "left_semi")


def dataset_compare(enriched: DataFrame, split) -> DataFrame:
    """Volume, error rate and mean latency of the main and reference periods, and new signatures."""
    timed = enriched.filter(F.col("timestamp").isNotNull())
    is_main = F.col("timestamp") >= split
    is_err = F.col("log_level").isin(P.ERROR_LEVELS)
    lat = X.latency_ms("message")
    side = timed.agg(
        F.count_if(is_main).alias("vol_main"),
        F.count_if(~is_main).alias("vol_ref"),
        F.count_if(is_main & is_err).alias("_err_main"),
        F.count_if(~is_main & is_err).alias("_err_ref"),
        F.avg(F.when(is_main, lat)).alias("_lat_main"),
        F.avg(F.when(~is_main, lat)).alias("_lat_ref"),
    )
    n_new = new_signatures(error_rows_by_period(enriched, split)).agg(
        F.count(F.lit(1)).alias("new_signatures"))

    def rate(err, vol):
        return F.coalesce(F.try_divide(F.lit(100.0) * F.col(err), F.col(vol)), F.lit(0.0))

    return side.crossJoin(n_new).select(
        "vol_main", "vol_ref", (F.col("vol_main") - F.col("vol_ref")).alias("vol_delta"),
        rate("_err_main", "vol_main").alias("err_rate_main"),
        rate("_err_ref", "vol_ref").alias("err_rate_ref"),
        (rate("_err_main", "vol_main") - rate("_err_ref", "vol_ref")).alias("err_rate_delta"),
        F.coalesce("_lat_main", F.lit(0.0)).alias("lat_main"),
        F.coalesce("_lat_ref", F.lit(0.0)).alias("lat_ref"),
        "new_signatures")


def rca_evidence(enriched: DataFrame, minutes: int = 60, top: int = 10) -> DataFrame:
    """What went wrong in the newest ``minutes``, compared with as long a time before.

    One row for each of the ``top`` most frequent kinds of error (messages equal but for
    numbers and ids): how often it came now and before, in how many sources, when first
    and last, and its first message.  Each row also has the bounds of the time window and
    its numbers of rows and errors.
    """
    end = enriched.agg(F.max("timestamp").alias("window_end"))
    length = F.make_dt_interval(mins=F.lit(minutes))
    start = F.col("window_end") - length
    rows = (enriched.join(F.broadcast(end), F.col("timestamp") > start - length)
            .withColumns({"window_start": start, "_now": F.col("timestamp") > start, "_error": F.col("log_level").isin(P.CRITICAL_LEVELS)}))
    now = lambda c: F.when(F.col("_now"), F.col(c))
    kinds = (rows.where("_error").groupBy(X.error_signature("message", None).alias("signature")).agg(
        F.count_if("_now").alias("count"), F.count_if(~F.col("_now")).alias("count_before"), F.count_distinct(now("source")).alias("sources"),
        F.min(now("timestamp")).alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.min_by("message", F.when(F.col("_now"), F.struct("timestamp", "message_id"))).alias("example_message"))
        .where("count > 0").orderBy(F.desc("count"), "signature").limit(top))
    window = rows.where("_now").groupBy("window_start", "window_end").agg(F.count("*").alias("window_rows"), F.count_if("_error").alias("window_errors"))
    ranked = kinds.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), "signature")))
    return ranked.join(F.broadcast(window))
