"""The trade contract of raw feed frames, as column expressions.

A frame is JSON text: a bare trade object, or a combined-stream envelope holding the
trade under ``data``. A trade must have the members ``e, E, s, p, q, T`` (exact case);
other members are ignored. ``e``, ``p``, ``q`` become text (strings unchanged, other
values as their JSON text, null as ''); ``s`` must be a string; ``E`` and ``T`` must be
integers, numbers (truncated toward zero) or text of an optional sign and digits.

Frames are parsed once into a VARIANT column and every check reads that value, so the
whole contract is evaluated in the JVM inside generated code, with no Python per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Members of a trade, wire name first, then our column name.
TRADE_MEMBERS = [
    ("e", "event_type"),
    ("E", "event_ms"),
    ("s", "symbol"),
    ("p", "price_raw"),
    ("q", "quantity_raw"),
    ("T", "trade_ms"),
]

# Reject reasons, in the order they are tested; the first that applies is reported.
REJECT_REASONS = ["not_object", "bad_payload", "missing_field", "null_symbol", "bad_time"]

ACCEPTED = "accepted"

# Name prefix of the observed frame counts of each contract check.
CONTRACT_METRICS = "frame_contract"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A JSON number as the value of a member that the contract takes as text.
_TEXT_MEMBER_NUMBER = r'("[epq]"[ \t\r\n]*:[ \t\r\n]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\r\n]*[,}])'
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(value: str | Column, parsed: Column | None = None) -> Column:
    """True when the whole text parses as one JSON object (RFC 8259), else false.

    Arrays, scalars, ``null``, empty, truncated or invalid text are not objects. Spark's
    JSON parsers stop after the first complete value, so text after the object (a
    second object, a stray brace or bracket) is caught by reading the text wrapped in
    brackets and as the one member of an object, which must both hold a single value.
    ``parsed`` may pass an existing ``try_parse_json`` of the same text so it is not
    parsed twice.
    """
    value = _col(value)
    parsed = F.try_parse_json(value) if parsed is None else parsed
    starts = value.rlike(r"^[ \t\r\n]*\{")
    single = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    single &= F.size(F.json_object_keys(F.concat(F.lit('{"x":'), value, F.lit("}")))) == 1
    return F.coalesce(starts & single & parsed.isNotNull(), F.lit(False))


def _member(v: Column, name: str) -> Column:
    """A member of an object VARIANT as a VARIANT; NULL when absent, a variant null when JSON null."""
    return F.variant_get(v, f"$.{name}", "variant") if name.isidentifier() else F.variant_get(
        v, f"$['{name}']", "variant"
    )


def is_object_variant(v: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def keep_last_of_repeated_members(spark: SparkSession) -> None:
    """Let the session read an object that repeats a member name, with the last value given."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_trade_payload(frames: DataFrame, value_col: str = "value", text_numbers: bool = False) -> DataFrame:
    """Add ``_frame`` (parsed frame or NULL when not an object), ``has_envelope`` and
    ``_trade`` (the ``data`` member when present, else the frame).

    A VARIANT keeps a number's value but not its spelling (``50797.0`` reads back as
    ``50797``). With ``text_numbers``, numbers of the members that the contract takes as
    text are quoted before parsing, and so keep it."""
    keep_last_of_repeated_members(frames.sparkSession)
    text = F.regexp_replace(value_col, _TEXT_MEMBER_NUMBER, '$1"$2"') if text_numbers else F.col(value_col)
    out = frames.withColumn("_parsed", F.try_parse_json(text))
    out = out.withColumn("_frame", F.when(is_json_object(value_col, F.col("_parsed")), F.col("_parsed"))).drop("_parsed")
    data = _member(F.col("_frame"), "data")
    out = out.withColumn("has_envelope", data.isNotNull())
    return out.withColumn("_trade", F.when(F.col("has_envelope"), data).otherwise(F.col("_frame")))


def with_contract(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the conformed trade columns and ``reject_reason`` (NULL when accepted).

    Conformed columns are NULL on rejected rows. Each member's VARIANT value, type
    name and text are computed once, in their own projection, so the generated code
    stays small and no member is looked up twice.
    """
    out = with_trade_payload(frames, value_col, text_numbers=True)
    trade = F.col("_trade")
    out = out.select(
        *frames.columns,
        "has_envelope",
        F.col("_frame").isNotNull().alias("_is_object"),
        # A bare frame already passed the object check; only an envelope's data needs one.
        F.when(F.col("has_envelope"), is_object_variant(trade)).otherwise(F.col("_frame").isNotNull())
        .alias("_trade_is_object"),
        *[_member(trade, w).alias(f"_m_{ours}") for w, ours in TRADE_MEMBERS],
    )
    out = out.select(
        "*",
        *[F.schema_of_variant(F.col(f"_m_{ours}")).alias(f"_k_{ours}") for _, ours in TRADE_MEMBERS],
        *[F.try_variant_get(F.col(f"_m_{ours}"), "$", "string").alias(f"_s_{ours}") for _, ours in TRADE_MEMBERS],
    )
    def long_of(ours: str) -> Column:
        kind, text = F.col(f"_k_{ours}"), F.col(f"_s_{ours}")
        return (
            F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(F.col(f"_m_{ours}"), "$", "bigint"))
            .when((kind == F.lit("STRING")) & text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
        )

    def text_of(ours: str) -> Column:
        member, kind, text = F.col(f"_m_{ours}"), F.col(f"_k_{ours}"), F.col(f"_s_{ours}")
        return (
            F.when(kind == F.lit("VOID"), F.lit(""))
            .when(kind == F.lit("STRING"), text)
            .otherwise(F.to_json(member))
        )

    missing = F.lit(False)
    for _, ours in TRADE_MEMBERS:
        missing = missing | F.col(f"_m_{ours}").isNull()
    out = out.select("*", long_of("event_ms").alias("_event_ms"), long_of("trade_ms").alias("_trade_ms"))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_object"))
        .when(~F.col("_trade_is_object"), F.lit("bad_payload"))
        .when(missing, F.lit("missing_field"))
        .when(F.coalesce(F.col("_k_symbol") != F.lit("STRING"), F.lit(True)), F.lit("null_symbol"))
        .when(F.col("_event_ms").isNull() | F.col("_trade_ms").isNull(), F.lit("bad_time"))
    )
    out = out.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    checked = out.select(
        *frames.columns,
        "has_envelope",
        "reject_reason",
        F.when(ok, text_of("event_type")).alias("event_type"),
        F.when(ok, F.col("_event_ms")).alias("event_ms"),
        F.when(ok, F.col("_s_symbol")).alias("symbol"),
        F.when(ok, text_of("price_raw")).alias("price_raw"),
        F.when(ok, text_of("quantity_raw")).alias("quantity_raw"),
        F.when(ok, F.col("_trade_ms")).alias("trade_ms"),
    )
    # Frame counts per run, published as observed metrics. The metrics node also keeps
    # later filters on the reject reason from being rewritten into the contract's
    # inputs, which would repeat the JSON parse inside the filter.
    return checked.observe(
        f"{CONTRACT_METRICS}_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def message_key(symbol: str | Column = "symbol") -> Column:
    """The message key of a trade: the UTF-8 bytes of its symbol, unchanged."""
    return F.encode(_col(symbol), "UTF-8")
