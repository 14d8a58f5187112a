"""Table readers: the log view, rule and definition tables.

Tables are Parquet files ``<base>/<name>.parquet``.  Readers are lazy; filters
and projections written later reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_ROW_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("LogLevel", T.StringType()),
    T.StructField("container_id", T.StringType()),
    T.StructField("container_name", T.StringType()),
    T.StructField("image_id", T.StringType()),
    T.StructField("image_name", T.StringType()),
    T.StructField("command", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("gl2_processing_error", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("RequestPath", T.StringType()),
    T.StructField("cpu_valor", T.DoubleType()),
    T.StructField("mem_valor", T.DoubleType()),
])

STORED_LOG_SCHEMA = T.StructType([
    T.StructField(n, T.StringType()) for n in ("log_hash", "timestamp", "source", "message", "ingested_at")
])

CATEGORY_RULE_SCHEMA = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("log_levels", T.ArrayType(T.StringType())),
])

# Largest rule or definition table folded into a single projection; larger
# configurations are rejected rather than silently truncated.
MAX_CONFIG_ROWS = 2000


def prepare(spark: SparkSession) -> None:
    """Log times are UTC instants; render and bucket them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    prepare(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parquet")


def in_file_order(rows: DataFrame) -> DataFrame:
    """Rows read from Parquet files with their place in the table as ``_row``: by name of the file, then as written."""
    return rows.withColumn("_row", F.struct("_metadata.file_path", "_metadata.row_index"))


def table_stream(spark: SparkSession, base: str, name: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """The files of one table under ``base`` read as a stream, oldest first.

    The table is one file or a folder of part files.  ``files_per_trigger`` bounds a
    micro-batch; without it, a batch takes all files that have arrived.
    """
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base)


def numbered(spark: SparkSession, path: str, name: str, number: Callable = int) -> list:
    """What follows ``name=`` in the names of the subfolders of ``path``; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [number(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=")]


def written(spark: SparkSession, path: str) -> bool:
    """Whether a job has completely written its output to ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def log_rows(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "log_rows", LOG_ROW_SCHEMA)


def dedup_log_rows(rows: DataFrame) -> DataFrame:
    """One row per message_id: a redelivered row repeats every column, so any copy is the row.

    Runs as a hash aggregate keyed by message_id with map-side partial
    aggregation; Catalyst prunes the columns later steps do not use.
    """
    return rows.dropDuplicates(["message_id"])


def normalize_columns(df: DataFrame) -> DataFrame:
    """Canonical ``timestamp, source, message`` with ingestion defaults.

    Column names are matched case-insensitively; missing key columns are added
    as NULL; NULL source becomes 'Unknown' and NULL message the empty string.
    """
    rename = {}
    for c in df.columns:
        low = c.lower()
        if low in ("timestamp", "source", "message") and c != low:
            rename[c] = low
    if rename:
        df = df.withColumnsRenamed(rename)
    for c, t in (("timestamp", "timestamp"), ("source", "string"), ("message", "string")):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df.withColumns({
        "source": F.coalesce(F.col("source"), F.lit("Unknown")),
        "message": F.coalesce(F.col("message"), F.lit("")),
    })


def clean_term_list(c) -> "F.Column":
    """Lower-cased, trimmed terms; empty strings and repeats removed, first occurrence kept."""
    cleaned = F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: F.lower(F.trim(x)))
    return F.array_distinct(F.filter(cleaned, lambda x: (x.isNotNull()) & (x != "")))


def category_rules_table(spark: SparkSession, base: str) -> DataFrame:
    """Validated category rules in rule order (see ``clean_term_list``)."""
    rules = table(spark, base, "category_rules")
    return (rules.select(
        F.col("rule_order").cast("int").alias("rule_order"),
        "name",
        clean_term_list(F.col("keywords")).alias("keywords"),
        clean_term_list(F.col("log_levels")).alias("log_levels"),
    ).orderBy("rule_order"))


def load_category_rules(spark: SparkSession, base: str) -> list[dict]:
    """Rule configuration for the category expression, read in rule order.

    The table is configuration (a handful of rows); it is validated and
    brought to the Spark driver once so categorisation compiles into one CASE.
    """
    rows = category_rules_table(spark, base).limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"category rule table has more than {MAX_CONFIG_ROWS} rules")
    rules = []
    for r in rows:
        if r["name"] is None or str(r["name"]).strip() == "":
            raise ValueError(f"category rule {r['rule_order']} has no name")
        rules.append({"rule_order": r["rule_order"], "name": r["name"],
                      "keywords": list(r["keywords"] or []), "log_levels": list(r["log_levels"] or [])})
    return rules
