"""Enrichment and row-wise projections of the log view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import patterns as P
from loglens.functions import text as X

ENRICHED_COLUMNS = ["message_id", "timestamp", "source", "message", "category", "log_level",
                    "message_length", "cpu_valor", "mem_valor", "container_name", "image_name",
                    "RequestPath"]


def with_level(rows: DataFrame) -> DataFrame:
    """Adds log_level, read from the message."""
    return rows.withColumn("_level", X.raw_log_level("message")).withColumn("log_level", X.capitalize("_level")).drop("_level")


def categorize(leveled: DataFrame, rules: Sequence[dict]) -> DataFrame:
    """Adds message_length and category to rows that have a log_level."""
    return leveled.withColumns({"message_length": F.length("message"), "category": X.category(rules, "log_level", "message")})


def enrich(view: DataFrame, rules: Sequence[dict]) -> DataFrame:
    """Adds message_length, log_level and category; every input column passes through."""
    return categorize(with_level(view), rules)


def explorer_prepare(enriched: DataFrame) -> DataFrame:
    """Priority, display id and flags used by the log explorer."""
    lvl = F.col("log_level")
    priority = (F.when(lvl == "Fail", 0).when(lvl == "Error", 1).when(lvl == "Warning", 2)
                 .when(lvl == "Info", 3).when(lvl == "Debug", 4).otherwise(5))
    log_id = F.concat_ws("_", X.format_ts("timestamp"), F.coalesce("source", F.lit("None")),
                         F.substring(F.coalesce("message", F.lit("None")), 1, 50))
    return enriched.withColumns({
        "priority": priority.cast("int"),
        "log_id": log_id,
        "has_trace": X.trace_id("message").isNotNull(),
        "is_error": lvl.isin(P.CRITICAL_LEVELS),
    })


def strip_blanks(c) -> "F.Column":
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_json_message(view: DataFrame) -> DataFrame:
    """JSON object messages to their LogLevel / Message / Category fields."""
    text = strip_blanks(F.col("message"))
    v = F.try_parse_json(text)
    # The JSON reader stops after the first value; inside brackets, trailing text is an error.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    is_obj = F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")) & whole, F.lit(False))
    return view.withColumn("_v", v).withColumn("is_json", is_obj).select(
        "*",
        F.when(F.col("is_json"), F.try_variant_get("_v", "$.LogLevel", "string")).alias("log_level_field"),
        F.when(F.col("is_json"), F.try_variant_get("_v", "$.Message", "string")).alias("message_field"),
        F.when(F.col("is_json"), F.try_variant_get("_v", "$.Category", "string")).alias("category_field"),
        F.when(~F.col("is_json"), F.col("message")).alias("message_text"),
    ).drop("_v")


def json_level_category(parsed: DataFrame, rules: Sequence[dict]) -> DataFrame:
    """Level and category of JSON-style rows from their LogLevel, Message and Category fields."""
    lvl_field = F.nullif(F.col("log_level_field"), F.lit(""))
    text = F.lower(F.when(F.col("is_json"), F.coalesce("message_field", F.lit("")))
                    .otherwise(F.coalesce("message", F.lit(""))))
    by_kw = None
    for needle, level in P.JSON_LEVEL_KEYWORDS:
        cond = text.contains(needle)
        by_kw = F.when(cond, level) if by_kw is None else by_kw.when(cond, level)
    json_level = F.coalesce(lvl_field, by_kw.otherwise(P.UNIDENTIFIED_LEVEL))
    cat_text = F.concat(F.coalesce("message_field", F.lit("")), F.lit(" "), F.coalesce("category_field", F.lit("")))
    return (parsed.withColumn("json_level", json_level)
            .withColumn("json_category", X.category(rules, "json_level", cat_text)))


ALERT_FIELDS = ["command", "container_id", "container_name", "created", "gl2_processing_error",
                "image_id", "image_name", "level", "LogLevel", "message", "source", "tag",
                "RequestPath", "cpu_valor", "mem_valor"]


def alert_value(df: DataFrame, name: str) -> "F.Column":
    c = F.col(name)
    dtype = dict(df.dtypes).get(name, "string")
    text = strip_blanks(c.cast("string"))
    if dtype in ("double", "float"):
        # very large and small numbers come as 1.5E-4: written out, without the zeros that fill a decimal up
        plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
        text = F.when(F.isnan(c), None).when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return F.coalesce(F.nullif(text, F.lit("")), F.lit("N/A"))


def format_alert_body(df: DataFrame, fields: Sequence[str] = ALERT_FIELDS) -> "F.Column":
    """Markdown alert body: '**field:** value' lines separated by a blank line."""
    parts = []
    for name in fields:
        if name in df.columns:
            parts.append(F.concat(F.lit(f"**{name}:** "), alert_value(df, name)))
        else:
            parts.append(F.lit(f"**{name}:** N/A"))
    return F.concat_ws("\n\n", *parts)


#: Characters of a message that the short alert table shows.
TABLE_MESSAGE_WIDTH = 300


def alert_table(enriched: DataFrame) -> "F.Column":
    """Markdown table of the five fields that a reader of an alert needs first."""
    message = F.coalesce("message", F.lit(""))
    shown = F.when(F.length(message) > TABLE_MESSAGE_WIDTH, F.concat(F.substring(message, 1, TABLE_MESSAGE_WIDTH), F.lit("..."))).otherwise(message)
    fields = {"Timestamp": F.when(F.col("timestamp").isNotNull(), X.format_ts("timestamp")), "Source": F.col("source"),
              "Level": F.col("log_level"), "Container": F.col("container_name"), "Message": shown}
    lines = [F.concat(F.lit(f"| **{label}** | "), F.coalesce(value, F.lit("N/A")), F.lit(" |\n")) for label, value in fields.items()]
    return F.concat(F.lit("| Campo | Valor |\n|---|---|\n"), *lines)


GELF_EXTRA_EXCLUDED = {"source", "message", "timestamp", "level"}


def gelf_payload(df: DataFrame) -> "F.Column":
    """GELF 1.1 JSON object; NULL, NaN and infinite fields are left out."""
    fields = [
        F.lit("1.1").alias("version"),
        F.coalesce("source", F.lit("Unknown")).alias("host"),
        F.coalesce("message", F.lit("")).alias("short_message"),
        (F.unix_micros(F.coalesce("timestamp", "received_at")) / 1e6).alias("timestamp"),
        F.col("level").alias("level"),
    ]
    for name, dtype in df.dtypes:
        if name in GELF_EXTRA_EXCLUDED:
            continue
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(F.abs(c) < float("inf"), c)
        elif dtype.startswith("timestamp"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        fields.append(c.alias(f"_{name}"))
    return F.to_json(F.struct(*fields))
