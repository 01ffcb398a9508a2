"""Raw app log handling: landing, classification and page-log parsing.

A log line is one JSON object. Each line is parsed once, inside the JVM,
into Spark's variant form, which keeps every value's JSON type; lines are
classified from it, and every traffic and product job reads the typed
page-log rows built here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import integer_or_null
from shopstream.functions.time import LOCAL_OFFSET, instant, local_date

KINDS = ("page", "start", "other", "malformed")
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _at(path: str) -> Column:
    """The JSON value at `path` of the parsed line, as a variant."""
    return F.try_variant_get(F.col("v"), path, "variant")


def _type(path: str) -> Column:
    """JSON type of the value at `path`: OBJECT<...>, ARRAY<...>, STRING,
    BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID (null); null when absent."""
    return F.schema_of_variant(_at(path))


def _is_object(path: str) -> Column:
    return F.coalesce(_type(path).startswith("OBJECT"), F.lit(False))


def _is_string(path: str) -> Column:
    return F.coalesce(_type(path) == "STRING", F.lit(False))


def _is_integer(path: str) -> Column:
    return F.coalesce(_type(path).isin(*_INT_TYPES), F.lit(False))


def _text(path: str) -> Column:
    """The value at `path` as text: strings as written, numbers as digits."""
    return F.try_variant_get(F.col("v"), path, "string")


def parse_logs(app_log: DataFrame) -> DataFrame:
    """Every app_log row with its parsed JSON (`v`, a variant) and its `kind`.

    The line is parsed once into Spark's binary variant form, which keeps
    each value's JSON type, so the rules below test types exactly.
    malformed: not a JSON object, no object `common` with a non-empty string
    `mid`, or no `ts` that is a JSON integer or a string of ASCII digits.
    Otherwise start (object `start`), page (object `page` with a non-empty
    string `page_id`) or other. Field names are case-sensitive.
    """
    trimmed = F.btrim(F.col("line"), F.lit(" \t\r\n"))
    # The parse is produced by a generator so that it runs once per line:
    # filters on the parsed values (kind = 'page') then stay above it
    # instead of being pushed down with a copy of the parse in every
    # predicate.
    parsed = app_log.select(
        "*", F.inline(F.array(F.struct(F.try_parse_json(F.col("line")).alias("v")))))
    ts_ok = _is_integer("$.ts") | (_is_string("$.ts") & F.coalesce(
        _text("$.ts").rlike(r"^[0-9]+\z"), F.lit(False)))
    well_formed = (
        # A valid JSON text that starts with '{' is an object; the ending
        # '}' rejects text trailing after it.
        F.col("v").isNotNull()
        & F.coalesce(trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))
        & _is_object("$.common")
        & _is_string("$.common.mid")
        & F.coalesce(F.length(_text("$.common.mid")) > 0, F.lit(False))
        & ts_ok
        & _text("$.ts").try_cast("bigint").isNotNull()
    )
    kind = (
        F.when(~well_formed, F.lit("malformed"))
        .when(_is_object("$.start"), F.lit("start"))
        .when(_is_object("$.page") & _is_string("$.page.page_id")
              & F.coalesce(F.length(_text("$.page.page_id")) > 0, F.lit(False)), F.lit("page"))
        .otherwise(F.lit("other"))
    )
    return parsed.withColumn("kind", kind).withColumn(
        "event_ms", F.when(F.col("kind") != "malformed", _text("$.ts").try_cast("bigint")))


def log_split(app_log: DataFrame) -> DataFrame:
    """kafka_offset, kind, mid, event_ms for every raw line."""
    p = parse_logs(app_log)
    return p.select(
        "kafka_offset",
        "kind",
        F.when(F.col("kind") != "malformed", _text("$.common.mid")).alias("mid"),
        "event_ms",
    )


def quarantine(app_log: DataFrame) -> DataFrame:
    """Malformed lines with their offset and raw text, for inspection."""
    return parse_logs(app_log).where(F.col("kind") == "malformed").select(
        "kafka_offset", "recv_time", "line")


COMMON_FIELDS = ("mid", "uid", "vc", "ch", "ar", "is_new")
PAGE_FIELDS = ("page_id", "last_page_id", "item_type", "item")


def _text_struct(fields) -> str:
    return "struct<" + ",".join(f"{f}:string" for f in fields) + ">"


def _displays() -> Column:
    """Display elements as (item, item_type) text pairs; an absent, null or
    non-array `displays` gives null. The whole array is cast in one step;
    only when that fails (an element that is not an object) are the
    elements read one by one."""
    whole = F.try_variant_get(F.col("v"), "$.displays", "array<struct<item:string,item_type:string>>")
    arr = F.try_variant_get(F.col("v"), "$.displays", "array<variant>")
    each = F.transform(arr, lambda e: F.struct(
        F.try_variant_get(e, "$.item", "string").alias("item"),
        F.try_variant_get(e, "$.item_type", "string").alias("item_type")))
    return F.coalesce(whole, each)


def _display_count() -> Column:
    arr = F.try_variant_get(F.col("v"), "$.displays", "array<variant>")
    return F.coalesce(F.size(arr), F.lit(0)).cast("int")


def page_rows(app_log: DataFrame, displays: bool = True) -> DataFrame:
    """Page logs with every parsed field, including the displays array (or
    only their count) and arrival time, for the jobs built on page logs."""
    p = parse_logs(app_log).where(F.col("kind") == "page")
    # Text fields of an object are read with one lookup per object.
    common = F.try_variant_get(F.col("v"), "$.common", _text_struct(COMMON_FIELDS))
    page = F.try_variant_get(F.col("v"), "$.page", _text_struct(PAGE_FIELDS))
    return p.select(
        "kafka_offset",
        "recv_time",
        *[common[c].alias(c) for c in COMMON_FIELDS],
        *[page[c].alias(c) for c in PAGE_FIELDS],
        F.when(_is_integer("$.page.duration_ms"),
               F.try_variant_get(F.col("v"), "$.page.duration_ms", "bigint")).alias("duration_ms"),
        instant("event_ms").alias("event_time"),
        (_displays() if displays else _display_count()).alias(
            "displays" if displays else "display_ct"),
        _is_object("$.err").alias("has_err"),
    )


PAGE_LOG_COLUMNS = (
    "kafka_offset", "mid", "uid", "vc", "ch", "ar", "is_new", "page_id", "last_page_id",
    "item_type", "item", "duration_ms", "event_time", "display_ct", "has_err",
)


def page_log_parse(app_log: DataFrame) -> DataFrame:
    """Typed page-log rows: device, page and display fields."""
    return page_rows(app_log, displays=False).select(*PAGE_LOG_COLUMNS)


def raw_log_landing(app_log: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Every raw line unchanged with its arrival day at the local offset."""
    return app_log.select(
        "kafka_offset",
        local_date(F.col("recv_time"), offset).alias("arrival_day"),
        "line",
    )


def error_logs(app_log: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Well-formed logs of any kind that carry an object `err`; the error
    code is its integer value (a JSON integer or a string of digits)."""
    p = parse_logs(app_log).where((F.col("kind") != "malformed") & _is_object("$.err"))
    code = F.when(_is_integer("$.err.error_code"),
                  F.try_variant_get(F.col("v"), "$.err.error_code", "bigint")).when(
        _is_string("$.err.error_code"), integer_or_null(_text("$.err.error_code")))
    return p.select(
        "kafka_offset",
        local_date(instant("event_ms"), offset).alias("day"),
        code.alias("error_code"),
        _text("$.common.vc").alias("vc"),
        _text("$.common.mid").alias("mid"),
    )
