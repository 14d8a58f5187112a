"""Reports on how services behave: after deployments, under synthetic checks, and when others fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions import patterns as P
from loglens.functions import text as X
from loglens.operators import extract as XT
from loglens.operators import sessions as S
from loglens.operators.quantiles import summarize
from loglens.plans import catalog, log_view
from loglens.session import materialize

SYNTHETIC_RUN = r"SYNTHETIC \| Check: ([^|]*) \| URL: (\S+) \| Status: (\w+)(?:.*?Duration: (\d+(?:\.\d+)?)ms)?"


def totals_before(points: DataFrame, facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``points`` with the sums of ``columns`` over all ``facts`` earlier than the point's ``time``.

    Whole minutes are summed first, so that a window over one row a minute gives
    each minute its start.  Only minutes that hold a point are then looked at in detail.
    """
    minute = F.date_trunc("minute", "time")
    counts = facts.groupBy("time").agg(*[F.sum(c).alias(c) for c in columns]).withColumn("minute", minute)
    points = points.withColumn("minute", minute)
    minutes = counts.groupBy("minute").agg(*[F.sum(c).alias(c) for c in columns]).unionByName(
        points.select("minute").distinct(), allowMissingColumns=True)
    before = Window.orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    starts = minutes.withColumn("minute", F.unix_seconds("minute")).groupBy("minute").agg(*[F.sum(c).alias(c) for c in columns]).select(
        F.timestamp_seconds("minute").alias("minute"), *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    near = counts.join(points.select("minute").distinct(), "minute", "left_semi").withColumn("_fact", F.lit(True))
    # at equal times a point stands before the facts, which are not earlier
    earlier = Window.partitionBy("minute").orderBy("time", F.col("_fact").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    inside = points.unionByName(near, allowMissingColumns=True).withColumns(
        {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in columns}).where("_fact IS NULL").drop("_fact")
    return inside.join(starts, "minute").withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).drop("minute", *[f"_{c}" for c in columns])


def deploy_regressions(spark: SparkSession, base: str, around_s: int = 3600) -> DataFrame:
    """Rows and errors of all sources before and after each deployment, and kinds of error first seen after it.

    Each number is the difference of two running totals, so overlapping hours of many
    deployments cost no more than separate ones.
    """
    rows = log_view.stored(spark, base).where("timestamp IS NOT NULL")
    failed = F.col("log_level").isin(P.ERROR_LEVELS)
    first_seen = rows.where(failed).groupBy(X.error_signature("message", None).alias("signature")).agg(F.min("timestamp").alias("time"))
    facts = materialize(rows.groupBy(F.col("timestamp").alias("time")).agg(F.count("*").alias("rows"), F.count_if(failed).alias("errors"))
                        .unionByName(first_seen.groupBy("time").agg(F.count("*").alias("new")), allowMissingColumns=True))
    deployed = XT.cicd_runs(rows).where("stage = 'Deploy'").select("message_id", F.col("timestamp").alias("deployed_at"), "status")
    sides = F.explode(F.array(*[F.lit(n) for n in (-1, 0, 1)])).alias("side")
    points = materialize(deployed.select("*", sides).withColumn("time", F.col("deployed_at") + F.make_dt_interval(secs=F.col("side") * around_s)))
    totals = totals_before(points, facts, ["rows", "errors", "new"])
    at = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column)))
    return totals.groupBy("message_id", "deployed_at", "status").agg(
        *[(at(c, side + 1) - at(c, side)).alias(f"{c}_{name}") for c in ("rows", "errors") for side, name in ((-1, "before"), (0, "after"))],
        (at("new", 1) - at("new", 0)).alias("new_signatures"))


def incident_cascades(spark: SparkSession, base: str, within_s: int = 300) -> DataFrame:
    """Pairs of sources of which one starts to fail soon after the other, and how much more often than by chance.

    Starts are joined by spans of ``within_s`` seconds, so each meets only those of its own span and the next.
    """
    starts = materialize(S.incident_sessions(catalog.enriched(spark, base)).select("source", F.unix_micros("session_start").alias("at")))
    span = F.floor(F.col("at") / (within_s * 1_000_000))
    first = starts.select(F.col("source").alias("first_source"), F.col("at").alias("first_at"), F.explode(F.array(span, span + 1)).alias("span"))
    delay = F.col("at") - F.col("first_at")
    pairs = (first.join(starts.select(F.col("source").alias("next_source"), "at", span.alias("span")), "span")
             .where((F.col("first_source") != F.col("next_source")) & (delay > 0) & (delay <= within_s * 1_000_000))
             .groupBy("first_source", "next_source").agg(F.count("*").alias("followups"), F.sum(delay).alias("delays")))
    sizes = starts.groupBy("source").agg(F.count("*").alias("sessions"))
    period = starts.agg(((F.max("at") - F.min("at")) / 1e6).alias("period_s"))
    by_chance = F.col("first_sessions") * F.col("next_sessions") * within_s / F.col("period_s")
    return (pairs.join(sizes.select(F.col("source").alias("first_source"), F.col("sessions").alias("first_sessions")), "first_source")
            .join(sizes.select(F.col("source").alias("next_source"), F.col("sessions").alias("next_sessions")), "next_source")
            .crossJoin(F.broadcast(period)).select(
                "first_source", "next_source", "followups", "first_sessions", "next_sessions",
                (F.lit(100.0) * F.col("followups") / F.col("first_sessions")).alias("share_pct"),
                (F.col("delays") / F.col("followups") / 1e6).alias("avg_delay_s"), (F.col("followups") / by_chance).alias("lift")))


def synthetic_runs(view: DataFrame) -> DataFrame:
    """Runs of synthetic checks: check_name, url, whether it failed, and its duration if known."""
    part = lambda n: F.regexp_extract("message", SYNTHETIC_RUN, n)
    return view.where(F.col("timestamp").isNotNull() & F.col("message").rlike(SYNTHETIC_RUN)).select(
        part(1).alias("check_name"), part(2).alias("url"), "message_id", F.unix_micros("timestamp").alias("at"),
        (part(3) != "SUCCESS").alias("failed"), part(4).try_cast("double").alias("duration_ms"))


def outages(runs: DataFrame) -> DataFrame:
    """Number, total and longest time of the outages of each check and URL.

    An outage lasts from its first failed run to the next good one, or to the last run.
    Runs that repeat the result before them are dropped hour by hour, so the window over
    the whole history of a check holds its changes and a row or two an hour.
    """
    check = ["check_name", "url"]
    by_hour = Window.partitionBy(*check, F.floor(F.col("at") / 3_600_000_000)).orderBy("at", "message_id")
    whole = Window.partitionBy(*check)
    in_order = whole.orderBy("at", "message_id")
    differs = lambda before: before.isNull() | (before != F.col("failed"))
    marks = (runs.withColumns({"_before": F.lag("failed").over(by_hour), "_last": F.lead("failed").over(by_hour).isNull()})
             .where(differs(F.col("_before")) | F.col("_last")))
    changes = marks.withColumns({"_before": F.lag("failed").over(in_order), "_end": F.max("at").over(whole)}).where(differs(F.col("_before")))
    lasting = changes.withColumn("_lasts", F.coalesce(F.lead("at").over(in_order), "_end") - F.col("at")).where("failed")
    return lasting.groupBy(*check).agg(F.count("*").alias("outages"), (F.sum("_lasts") / 1e6).alias("downtime_s"), (F.max("_lasts") / 1e6).alias("longest_outage_s"))


def synthetic_availability(spark: SparkSession, base: str) -> DataFrame:
    """Runs, failures, durations and outages of every synthetic check and URL."""
    check = ["check_name", "url"]
    runs = materialize(synthetic_runs(log_view.stored(spark, base)))
    counts = runs.groupBy(*check).agg(F.count("*").alias("runs"), F.count_if("failed").alias("failures"))
    durations = summarize(runs, "duration_ms", {"p95_ms": 0.95}, check).select(*check, "p95_ms")
    return counts.join(durations, check).join(outages(runs), check, "left").select(
        *check, "runs", "failures", (F.lit(100.0) * (F.col("runs") - F.col("failures")) / F.col("runs")).alias("availability_pct"), "p95_ms",
        F.coalesce("outages", F.lit(0)).alias("outages"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("downtime_s", "longest_outage_s")])


SYNTHETIC_AVAILABILITY_SQL = r"""
WITH runs AS (
  SELECT g.check_name, g.url, "timestamp" AS t, message_id, g.status <> 'SUCCESS' AS failed, TRY_CAST(g.ms AS DOUBLE) AS ms
  FROM (SELECT DISTINCT ON (message_id) message_id, "timestamp", regexp_extract(message,
          'SYNTHETIC \| Check: ([^|]*) \| URL: (\S+) \| Status: (\w+)(?:.*?Duration: (\d+(?:\.\d+)?)ms)?', ['check_name', 'url', 'status', 'ms']) AS g
        FROM log_rows WHERE "timestamp" IS NOT NULL
          AND regexp_matches(message, 'SYNTHETIC \| Check: ([^|]*) \| URL: (\S+) \| Status: (\w+)'))
), marked AS (
  SELECT *, failed AND NOT coalesce(lag(failed) OVER w, false) AS starts,
         min(CASE WHEN NOT failed THEN t END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS mended,
         max(t) OVER (PARTITION BY check_name, url) AS last_run
  FROM runs WINDOW w AS (PARTITION BY check_name, url ORDER BY t, message_id)
), lasting AS (
  SELECT *, CASE WHEN starts THEN epoch_us(coalesce(mended, last_run)) - epoch_us(t) END AS us FROM marked
)
SELECT check_name, url, count(*) AS runs, count(*) FILTER (failed) AS failures,
       100.0 * count(*) FILTER (NOT failed) / count(*) AS availability_pct, quantile_cont(ms, 0.95) AS p95_ms,
       count(us) AS outages, coalesce(sum(us), 0) / 1e6 AS downtime_s, coalesce(max(us), 0) / 1e6 AS longest_outage_s
FROM lasting GROUP BY check_name, url
"""
