"""Following application log files: every line of text becomes a tagged point, once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators import extract as XT
from loglens.session import run_dir
from loglens.sources import tables as TB
from loglens.streaming.jobs import run

POINTS = ("file_path string, line_no long, event_time timestamp, source string, trace_id string, message string, duration_ms long, "
          "date date, level string")
COUNTS = "log string, lines long"


def log_name(path: str) -> Column:
    """The log that a file belongs to: what its folder ``log=<name>`` says, or else the file itself."""
    name = F.regexp_extract(path, "/log=([^/]+)/", 1)
    for _ in range(2):  # folder names are escaped, and escaped again in the paths of files
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(F.col(path).contains("/log="), name).otherwise(F.col(path))


def number_lines(lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add ``log`` and ``line_no`` to rows (value, path, block) as read from text files.

    A log's files follow each other by name, and its first new line follows the lines
    that ``earlier`` (log, lines) counts.  Lines are counted by block of a file, so a
    very long file is numbered by many tasks.
    """
    placed = lines.withColumns({"log": log_name("path"), "place": F.monotonically_increasing_id()})
    blocks = placed.groupBy("log", "path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("log").orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.withColumn("before", F.coalesce(F.sum("lines").over(before), F.lit(0)))
              .join(earlier.groupBy("log").agg(F.sum("lines").alias("known")), "log", "left")
              .select("path", "block", (F.coalesce("known", F.lit(0)) + F.col("before") - F.col("first") + 1).alias("shift")))
    return placed.join(starts, ["path", "block"]).withColumn("line_no", F.col("place") + F.col("shift"))


def follow_log_files(spark: SparkSession, folder: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Read the text files under ``folder`` as they arrive, and write their lines as points by date and level.

    Files in a folder ``log=<name>`` are the parts of one log, as rotation leaves them.  Each
    batch of files writes points and line counts under its number, so one that runs again
    after a stop replaces what it wrote, and the checkpoint knows which files are done.
    """
    TB.prepare(spark)
    root = root or run_dir(spark, "log_points")
    points, counts = f"{root}/points", f"{root}/counts"

    def add_lines(batch: DataFrame, number: int) -> None:
        earlier = spark.createDataFrame([], COUNTS)
        if number:
            earlier = spark.read.schema(COUNTS).parquet(counts).where(F.col("batch_id") < number)
        lines = number_lines(batch, earlier)
        lines.groupBy("log").agg(F.count("*").alias("lines")).coalesce(1).write.mode("overwrite").parquet(f"{counts}/batch_id={number}")
        parsed = XT.collector_points(lines.select(F.col("log").alias("file_path"), "line_no", F.col("value").alias("line")))
        (parsed.withColumn("date", F.to_date("event_time")).drop("line").hint("rebalance", "date", "level")
         .write.partitionBy("date", "level").mode("overwrite").parquet(f"{points}/batch_id={number}"))
    text = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    lines = text.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    run(lines.writeStream.queryName("log_files").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(add_lines), trigger, f"{root}/progress")
    return spark.read.schema(POINTS).parquet(points).select("file_path", "line_no", "event_time", "level", "source", "trace_id", "message", "duration_ms")
