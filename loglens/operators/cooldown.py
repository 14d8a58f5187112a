"""Greedy cooldown chains computed with joins, so that no key has to fit in one task.

Per key, candidates sorted by time t_1 < t_2 < ...; the first is emitted, and
each later emission is the first candidate at least ``cooldown`` after the
previous emission.  Every candidate c has a successor ``nxt(c)`` = the first
candidate with t >= t(c) + cooldown; the emitted ones are exactly the chain
root, nxt(root), nxt(nxt(root)), ...  The successor links come from an as-of
join partitioned by (key, cooldown bucket); chain membership comes from
pointer doubling (nxt, nxt^2, nxt^4, ... as hash joins on the candidate id,
one checkpoint per round).  Every shuffle is keyed by candidate or by
(key, bucket), so a key holding a third of all rows is spread over many
tasks.  The chain is at most span / cooldown long, so the number of rounds is
about log2(span / cooldown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.session import materialize


def successors(cands: DataFrame, key: str, cooldown_us: int) -> DataFrame:
    """(key, t, nt): nt = first candidate time >= t + cooldown of the same key, NULL if none."""
    b = F.floor(F.col("_p") / cooldown_us)
    points = (cands.select(key, F.col("t").alias("_p"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_q"))
              .unionByName(cands.select(key, (F.col("t") + cooldown_us).alias("_p"), F.lit(0).alias("_kind"),
                                        F.col("t").alias("_q")))
              .withColumn("_b", b))
    w = Window.partitionBy(key, "_b").orderBy("_p", "_kind").rowsBetween(0, Window.unboundedFollowing)
    found = points.withColumn("_nt", F.first(F.when(F.col("_kind") == 1, F.col("_p")), ignorenulls=True).over(w))
    queries = found.filter(F.col("_kind") == 0).select(key, F.col("_q").alias("t"), "_b", "_nt")
    # unresolved queries take the first candidate of the next non-empty bucket
    firsts = cands.groupBy(key, F.floor(F.col("t") / cooldown_us).alias("_b")).agg(F.min("t").alias("_first"))
    open_b = queries.filter(F.col("_nt").isNull()).select(key, "_b").distinct()
    marks = (open_b.select(key, "_b", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_first"))
             .unionByName(firsts.select(key, "_b", F.lit(1).alias("_kind"), "_first")))
    # a bucket's own first candidate sorts before its open mark, so only later buckets follow it
    wk = Window.partitionBy(key).orderBy("_b", F.col("_kind").desc()).rowsBetween(1, Window.unboundedFollowing)
    later = (marks.withColumn("_later", F.first("_first", ignorenulls=True).over(wk))
             .filter(F.col("_kind") == 0).select(key, "_b", "_later"))
    return (queries.join(later, [key, "_b"], "left")
            .select(key, "t", F.coalesce("_nt", "_later").alias("nt")))


def chain_members(cands: DataFrame, key: str, cooldown_us: int, max_rounds: int = 64) -> DataFrame:
    """(key, t) of the emitted candidates: root of each key and its successors."""
    jump = materialize(successors(cands, key, cooldown_us))
    chain = materialize(cands.groupBy(key).agg(F.min("t").alias("t")))
    for _ in range(max_rounds):
        reached = (chain.join(jump, [key, "t"]).filter(F.col("nt").isNotNull())
                   .select(key, F.col("nt").alias("t")))
        grown = materialize(chain.unionByName(reached).distinct())
        if grown.count() == chain.count():
            return chain
        chain = grown
        nxt = jump.select(key, F.col("t").alias("nt"), F.col("nt").alias("_nn"))
        jump = materialize(jump.join(nxt, [key, "nt"], "left").select(key, "t", F.col("_nn").alias("nt")))
    raise RuntimeError("cooldown chain did not close")


def cumulative_rows(cands: DataFrame, key: str, bucket_us: int) -> DataFrame:
    """Adds ``before``: rows of the same key with an earlier time (counts ``_n`` per candidate)."""
    cb = F.floor(F.col("t") / bucket_us)
    with_b = cands.withColumn("_cb", cb)
    sums = with_b.groupBy(key, "_cb").agg(F.sum("_n").alias("_s"))
    wo = Window.partitionBy(key).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_off", F.coalesce(F.sum("_s").over(wo), F.lit(0))).select(key, "_cb", "_off")
    wi = Window.partitionBy(key, "_cb").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    inside = with_b.withColumn("_in", F.coalesce(F.sum("_n").over(wi), F.lit(0)))
    return inside.join(offsets, [key, "_cb"]).withColumn("before", F.col("_off") + F.col("_in")).drop(
        "_cb", "_off", "_in")


def cooldown_alerts(cands: DataFrame, key: str, cooldown_us: int) -> DataFrame:
    """Emitted candidates with ``suppressed`` = rows skipped since the previous emission of the key.

    ``cands``: key, t (micros, one row per distinct time), message_id (first
    id at that time), _n (rows at that time).
    """
    members = chain_members(cands.select(key, "t"), key, cooldown_us)
    counted = cumulative_rows(cands, key, cooldown_us)
    emitted = counted.join(members, [key, "t"], "left_semi")
    w = Window.partitionBy(key).orderBy("t")
    return emitted.withColumn(
        "suppressed", F.coalesce(F.col("before") - F.lag("before").over(w) - 1, F.lit(0)).cast("long"))
