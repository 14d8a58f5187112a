"""File formats: quoted CSV exports, header-less CSV logs, JSON store sections, text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("message", T.StringType()),
])


# Log text keeps its leading and trailing blanks through CSV files.
KEEP_BLANKS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_headerless_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header-less (timestamp, source, message) CSV log files; quoted multi-line messages allowed."""
    df = (spark.read.schema(RAW_LOG_SCHEMA).option("multiLine", True).options(**KEEP_BLANKS)
          .option("mode", "PERMISSIVE").csv(path))
    return df.withColumn("timestamp", F.try_to_timestamp("timestamp"))


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """(timestamp, source, message) rows as header-less CSV; timestamps with microseconds."""
    (df.select(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp"), "source", "message")
     .write.mode("overwrite").options(**KEEP_BLANKS).csv(path))


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV export of the log server with an explicit schema."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .options(**KEEP_BLANKS).csv(path))


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Header CSV with every field quoted; a rerun overwrites the folder."""
    (df.write.mode("overwrite").option("header", True).option("quoteAll", True)
     .options(**KEEP_BLANKS).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).options(**KEEP_BLANKS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .options(**KEEP_BLANKS).csv(path))


JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_section(df: DataFrame, path: str) -> None:
    """JSON lines with microsecond timestamps, so a section reads back unchanged."""
    df.write.mode("overwrite").option("timestampFormat", JSON_TIME_FORMAT).json(path)


def read_json_section(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIME_FORMAT).json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text log files with their file path."""
    return spark.read.text(path).withColumn("file_path", F.input_file_name())


def file_sha256(spark: SparkSession, path: str) -> DataFrame:
    """SHA-256 of each file under ``path`` (audit of ingested files), read as binary files."""
    return (spark.read.format("binaryFile").load(path)
            .select(F.col("path").alias("file_path"), F.col("length").alias("bytes"),
                    F.sha2(F.col("content"), 256).alias("sha256")))


RULES_JSON_SCHEMA = T.StructType([T.StructField("categories", T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("log_levels", T.ArrayType(T.StringType())),
])))])


def read_rules_json(spark: SparkSession, path: str) -> DataFrame:
    """Category rules from a JSON configuration ``{"categories": [{name, keywords, log_levels}, ...]}``.

    The list order is the rule order (1 = first), as in the rule table.
    """
    doc = spark.read.schema(RULES_JSON_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.posexplode("categories").alias("_pos", "_r")).select(
        (F.col("_pos") + 1).cast("int").alias("rule_order"), "_r.name", "_r.keywords", "_r.log_levels")


STORE_JSON_SCHEMA = T.StructType([
    T.StructField("collected_logs", T.ArrayType(T.StructType([
        T.StructField(n, T.StringType()) for n in ("log_hash", "timestamp", "source", "message", "ingested_at")]))),
    T.StructField("metric_definitions", T.MapType(T.StringType(), T.StructType([
        T.StructField("name", T.StringType()), T.StructField("regex", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("threshold", T.DoubleType())]))),
    T.StructField("metric_values", T.ArrayType(T.StructType([
        T.StructField("metric_id", T.StringType()), T.StructField("timestamp", T.StringType()),
        T.StructField("value", T.DoubleType())]))),
])


def read_json_store(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Sections of a single-document JSON log store: logs, metric definitions (a map by id), values."""
    doc = spark.read.schema(STORE_JSON_SCHEMA).option("multiLine", True).json(path)
    logs = doc.select(F.explode("collected_logs").alias("r")).select("r.*")
    defs = doc.select(F.explode("metric_definitions").alias("metric_id", "d")).select("metric_id", "d.*")
    values = doc.select(F.explode("metric_values").alias("v")).select("v.*")
    return {"collected_logs": logs, "metric_definitions": defs, "metric_values": values}
