"""A live view of the newest time-series points, kept small by dropping what is too old to show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.session import run_dir
from loglens.sources import tables as TB
from loglens.streaming.jobs import TSDB_SCHEMA

KEYS = ["point_time", "level", "source", "trace_id"]
FIELDS = {"message": ("str_value", "string"), "duration": ("int_value", "long")}
STATE = ", ".join(["point_time timestamp, level string, source string, trace_id string",
                   *(f"{name} struct<place: struct<batch: long, file: string, block: long, row: long>, value: {kind}>" for name, (_, kind) in FIELDS.items())])


class LiveView:
    """Points of the last ``minutes`` as they stream in; ``start`` it, read ``rows`` at any time, then ``stop`` it.

    A view with the same ``root`` goes on where the last one stopped.  Its state is the
    newest minutes only, written anew by every batch.
    """

    def __init__(self, spark: SparkSession, base: str, root: str | None = None, minutes: int = 5):
        self.spark, self.base, self.minutes = spark, base, minutes
        self.root = root or run_dir(spark, "live_view")
        self.query: StreamingQuery | None = None

    def start(self, **trigger) -> LiveView:
        """Begin to follow the points, looking for new ones every five seconds unless ``trigger`` says otherwise."""
        points = TB.table_stream(self.spark, self.base, "tsdb_points", TSDB_SCHEMA).where("measurement = 'log_entry'")
        placed = points.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
        self.query = (placed.writeStream.queryName("live_view").option("checkpointLocation", f"{self.root}/checkpoint")
                      .foreachBatch(self.add).trigger(**(trigger or {"processingTime": "5 seconds"})).start())
        return self

    def stop(self) -> None:
        if self.query:
            self.query.stop()

    def state(self, before: int | None = None) -> DataFrame:
        """The points as the last batch left them, or the last one with a smaller number than ``before``."""
        done = [n for n in TB.numbered(self.spark, f"{self.root}/points", "batch_id")
                if (before is None or n < before) and TB.written(self.spark, f"{self.root}/points/batch_id={n}")]
        if not done:
            return self.spark.createDataFrame([], STATE)
        return self.spark.read.schema(STATE).parquet(f"{self.root}/points/batch_id={max(done)}")

    def add(self, batch: DataFrame, number: int) -> None:
        """Put new points with the old ones that are still in range; if a field of a point repeats, its first value stays."""
        place = F.struct(F.lit(number).cast("long").alias("batch"), "file", "block", F.monotonically_increasing_id().alias("row"))
        new = batch.withColumn("place", place).select(*KEYS, *[
            F.when(F.col("field") == name, F.struct("place", F.col(value).alias("value"))).alias(name) for name, (value, _) in FIELDS.items()])
        old = self.state(before=number)
        newest = old.select("point_time").union(batch.select("point_time")).agg(F.max("point_time")).first()[0]
        rows = old.unionByName(new).where(F.col("point_time") >= F.lit(newest) - F.make_interval(mins=F.lit(self.minutes)))
        first = [F.min(F.when(F.col(name)["value"].isNotNull(), F.col(name))).alias(name) for name in FIELDS]
        rows.groupBy(*KEYS).agg(*first).write.mode("overwrite").parquet(f"{self.root}/points/batch_id={number}")

    def rows(self, levels: tuple = ("ERROR", "WARNING"), pattern: str = "(?i)timeout|fail") -> DataFrame:
        """The points of these levels whose message matches, newest first."""
        shown = self.state().select(*KEYS, *[F.col(name)["value"].alias(name) for name in FIELDS])
        return shown.where(F.col("level").isin(*levels) & F.col("message").rlike(pattern)).orderBy(F.desc("point_time"))


def stream_live_filter(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """What the live view shows once it has read all points that have arrived."""
    view = LiveView(spark, base, root).start(availableNow=True)
    view.query.awaitTermination()
    return view.rows()
