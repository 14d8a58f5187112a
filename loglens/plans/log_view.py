"""The log view: every log row once, parsed, stored between applications, and extended by new files.

Level, latency and trace id are read from the text when a file of ``log_rows`` is taken
in, and never again.  A stream over the table's files remembers in its checkpoint which of
them the view holds, so a later application reads what is stored and adds only new
files.  Batches are in order of arrival and sorted by time inside, so filters on time,
source or level skip most of them.
"""

from __future__ import annotations

import re
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from loglens.functions import text as X
from loglens.operators import enrich as E
from loglens.session import checkpoint_root
from loglens.sources import tables as T

VIEW_SCHEMA = ST.StructType([*T.LOG_ROW_SCHEMA, *(ST.StructField(n, t()) for n, t in (
    ("log_level", ST.StringType), ("latency_ms", ST.DoubleType), ("trace_id", ST.StringType), ("file", ST.StringType)))])

FILE_SCHEMA = "file string, first_arrival timestamp, rows long, added long, late long, max_delay_s double"

#: Rows that arrive so many seconds after their event count as late.
LATE_S = 600

#: Bytes of rows that one task sorts in memory, and those of a row without its message.
TASK_BYTES = 64 << 20
ROW_BYTES = 500

#: Bytes up to which parts grow before there are more of them than Spark shuffles without sorting.
MOST_BYTES = 320 << 20

#: Views that this process has brought up to date: their folder by application, tables folder and input files.
_current: dict[tuple, str] = {}


def build(rows: DataFrame, size: int = 0) -> DataFrame:
    """Rows without redelivered copies, with log_level, latency_ms and trace_id.

    One shuffle deals rows out by arrival and id, which also brings the copies of a row
    together, as they share both.  For large batches the number of its parts follows their
    ``size`` in bytes, so that no task has more rows than it can sort in memory.  Above a
    number of parts, tasks that deal rows out sort them too and spill what they read, so
    parts first grow before there are more.
    """
    unsorted = int(rows.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    parts = max(min(size // TASK_BYTES, unsorted), size // MOST_BYTES)
    number = [parts] if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    once = rows.repartitionByRange(*number, "received_at", "message_id").dropDuplicates(["received_at", "message_id"])
    return E.with_level(once).withColumns(
        {"latency_ms": X.latency_ms("message"), "trace_id": X.trace_id("message")}).sortWithinPartitions("timestamp")


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """The view in the folder ``root``, with the file and the batch that each row came from."""
    return spark.read.schema(VIEW_SCHEMA).parquet(f"{root}/rows")


def add_rows(batch: DataFrame, number: int, root: str) -> None:
    """Add one batch of rows with their ``file`` to the view, and what each file brought to the table ``files``.

    A batch that comes again after a stop replaces what it wrote.
    """
    spark = batch.sparkSession
    fresh = batch
    first, last, size = batch.agg(F.min("received_at"), F.max("received_at"), F.sum(ROW_BYTES + F.coalesce(F.octet_length("message"), F.lit(0)))).first()
    if number:
        # copies of a row have its time of arrival, so only stored rows of the same period matter
        known = read_rows(spark, root).where((F.col("batch_id") < number) & F.col("received_at").between(F.lit(first), F.lit(last)))
        fresh = batch.join(known.select("message_id"), "message_id", "left_anti")
    build(fresh, size or 0).select(*VIEW_SCHEMA.names).write.mode("overwrite").parquet(f"{root}/rows/batch_id={number}")
    added = read_rows(spark, f"{root}").where(F.col("batch_id") == number)
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / 1e6
    brought = added.groupBy("file").agg(F.count("*").alias("added"), F.count_if(delay > LATE_S).alias("late"), F.max(delay).alias("max_delay_s"))
    files = batch.groupBy("file").agg(F.min("received_at").alias("first_arrival"), F.count("*").alias("rows")).join(brought, "file", "left")
    files.na.fill(0, ["added", "late"]).coalesce(1).write.mode("overwrite").parquet(f"{root}/files/batch_id={number}")


def take_in(spark: SparkSession, base: str, root: str, files_per_batch: int | None = None) -> None:
    """Add the files of ``log_rows`` that the view in ``root`` doesn't hold yet; one application at a time may do so."""
    rows = T.table_stream(spark, base, "log_rows", T.LOG_ROW_SCHEMA, files_per_batch)
    query = (rows.select(*T.LOG_ROW_SCHEMA.names, F.col("_metadata.file_path").alias("file")).writeStream.queryName("log_view")
             .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(lambda batch, number: add_rows(batch, number, root))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """What each file brought: its rows, those that were new, how many of these were late, and the longest delay."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{root}/files").drop("batch_id")


def file_names(paths) -> set[str]:
    """Paths of files with one slash after the scheme, as Spark writes local ones both ways."""
    return {re.sub("^([a-z]+):/+", r"\1:/", path) for path in paths}


def stored(spark: SparkSession, base: str, anew: bool = False) -> DataFrame:
    """The view of the tables in ``base``, brought up to date once for each list of input files.

    It lies under the shared folder, in a folder named for ``base``.  If files that it
    holds are gone, it starts anew.  After files were overwritten under their old
    names, call ``refresh``.
    """
    files = file_names(T.log_rows(spark, base).inputFiles())
    key = (spark.sparkContext.applicationId, base.rstrip("/"), hash(frozenset(files)))
    if anew or key not in _current:
        views = f"{checkpoint_root(spark)}/loglens/log_view/{md5(base.rstrip('/').encode()).hexdigest()}"
        last = max(T.numbered(spark, views, "view"), default=0)
        held = set()
        if T.numbered(spark, f"{views}/view={last}/files", "batch_id"):
            held = file_names(r[0] for r in arrivals(spark, f"{views}/view={last}").select("file").toLocalIterator())
        root = f"{views}/view={last + (anew or not held <= files)}"
        take_in(spark, base, root)
        _current[key] = root
    return read_rows(spark, _current[key]).drop("file", "batch_id")


def refresh(spark: SparkSession, base: str) -> DataFrame:
    """Write the view of ``base`` anew and return it."""
    return stored(spark, base, anew=True)
