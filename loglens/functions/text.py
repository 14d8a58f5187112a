"""Column expressions over log text.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions import patterns as P


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract(c: str | Column, pattern: str, group: int = 1) -> Column:
    """First match of ``pattern`` (capture ``group``), NULL when absent."""
    return F.nullif(F.regexp_extract(col(c), pattern, group), F.lit(""))


def extract_all(c: str | Column, pattern: str, group: int = 0) -> Column:
    """All non-overlapping matches of ``pattern`` in order of position."""
    return F.regexp_extract_all(col(c), F.lit(pattern), F.lit(group))


def capitalize(c: str | Column) -> Column:
    """First character upper-case, the rest lower-case (one word, not title case)."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def log_level(message: str | Column = "message") -> Column:
    """Level from a ``LogLevel`` field, else from keywords, else 'Não identificado', capitalised."""
    return capitalize(raw_log_level(message))


def raw_log_level(message: str | Column = "message") -> Column:
    """Level word before capitalisation (compute once, then ``capitalize``)."""
    msg = col(message)
    low = F.lower(msg)
    by_keyword = None
    for needle, level in P.LEVEL_KEYWORDS:
        cond = low.contains(needle)
        by_keyword = F.when(cond, F.lit(level)) if by_keyword is None else by_keyword.when(cond, F.lit(level))
    by_keyword = by_keyword.otherwise(F.lit(P.UNIDENTIFIED_LEVEL))
    return F.coalesce(extract(msg, P.LEVEL_FIELD), by_keyword)


def category(rules: Sequence[dict], level: str | Column = "log_level",
             text: str | Column = "message") -> Column:
    """First rule (in the given order) whose levels hold the level or whose keyword occurs.

    ``rules`` is the small, validated rule configuration (see
    ``loglens.sources.tables.load_category_rules``); it becomes one CASE
    expression, so categorisation is a projection and never a join.
    """
    low_level = F.lower(col(level))
    low_text = F.lower(col(text))
    expr = None
    for rule in rules:
        conds = []
        if rule["log_levels"]:
            conds.append(low_level.isin(list(rule["log_levels"])))
        for kw in rule["keywords"]:
            conds.append(low_text.contains(kw))
        if not conds:
            continue
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(rule["name"])) if expr is None else expr.when(cond, F.lit(rule["name"]))
    if expr is None:
        return F.lit(P.UNCATEGORIZED)
    return expr.otherwise(F.lit(P.UNCATEGORIZED))


def mask_pii(message: str | Column = "message") -> Column:
    """CPF, then e-mail, then IPv4 replaced by fixed masks; idempotent."""
    m = F.regexp_replace(col(message), P.CPF, P.CPF_MASK)
    m = F.regexp_replace(m, P.EMAIL, P.EMAIL_MASK)
    return F.regexp_replace(m, P.IPV4, P.IP_MASK)


def text_or_none(message: str | Column = "message") -> Column:
    """Message text with NULL spelled 'None', as signatures group missing text."""
    return F.coalesce(col(message), F.lit("None"))


def number_signature(message: str | Column = "message", width: int | None = 100,
                     token: str = "<NUM>") -> Column:
    s = F.regexp_replace(text_or_none(message), P.NUMBER, token)
    return F.substring(s, 1, width) if width else s


def error_signature(message: str | Column = "message", width: int | None = 150) -> Column:
    """Digits to <NUM>, then UUIDs to <UUID>, optionally cut to ``width`` characters."""
    s = F.regexp_replace(text_or_none(message), P.NUMBER, "<NUM>")
    s = F.regexp_replace(s, P.UUID, "<UUID>")
    return F.substring(s, 1, width) if width else s


def pattern_signature(message: str | Column = "message", width: int = 200) -> Column:
    """Numbers, UUIDs, IPs and e-mails replaced by placeholders (numbers first)."""
    s = F.regexp_replace(text_or_none(message), P.NUMBER, "[NUM]")
    s = F.regexp_replace(s, P.UUID, "[UUID]")
    s = F.regexp_replace(s, P.IPV4, "[IP]")
    s = F.regexp_replace(s, P.EMAIL, "[EMAIL]")
    return F.substring(s, 1, width)


def trace_id(message: str | Column = "message") -> Column:
    """First UUID as written, else the 32-hex id after 'TraceId:' / 'TraceId='."""
    msg = col(message)
    return F.coalesce(extract(msg, P.UUID, 0), extract(msg, P.TRACE_ID_FIELD, 1))


def normalized_trace_id(c: str | Column) -> Column:
    return F.replace(F.lower(col(c)), F.lit("-"), F.lit(""))


def latency_ms(message: str | Column = "message") -> Column:
    """Latency in milliseconds stated by the message, NULL when none is stated."""
    msg = col(message)
    value = (F.regexp_extract(msg, P.LATENCY, 1)).try_cast("double")
    unit = F.lower(F.regexp_extract(msg, P.LATENCY, 2))
    return (F.when(unit == "s", value * 1000.0)
             .when(unit.isin("us", "µs"), value / 1000.0)
             .otherwise(value))


def number_after(message: str | Column, pattern: str) -> Column:
    return (extract(message, pattern, 1)).try_cast("double")


def real_number(c: str | Column) -> Column:
    """The value when it is a number (NULL and NaN count as missing)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def format_ts(ts: str | Column, null_text: str | None = "NaT") -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.ffffff' when the instant has a fraction (session time zone)."""
    ts = col(ts)
    micros = F.unix_micros(ts) % 1_000_000
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    text = F.when(micros != 0, F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(base)
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def parse_ts_text(c: str | Column) -> Column:
    """Stored timestamp text ('yyyy-MM-dd HH:mm:ss[.ffffff]'), NULL when unknown or damaged."""
    c = col(c)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    return F.when(shaped, F.try_to_timestamp(c))


def uniform_key(c: str | Column, seed: int) -> Column:
    """A value in [0, 1) from a seeded 64-bit hash of ``c``: uniform over rows, fixed per (row, seed)."""
    return F.xxhash64(col(c), F.lit(seed)).cast("double") / 2.0 ** 64 + 0.5


def any_of(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
