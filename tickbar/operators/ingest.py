"""Feed frames to conformed trades: object check, envelope, contract, rejects.

All of it is row-local: no shuffle, so ingest scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import decimal_text_to_double
from ..functions.avro import frame_header, parse_record_schema, with_avro_body
from ..functions.frames import ACCEPTED, is_json_object, keep_last_of_repeated_members, message_key, with_contract, with_trade_payload
from ..schemas import CONFORMED_TRADE_SCHEMA, TRADE_FIELD_NAMES
from ..session import spread_for_cpu

CONFORMED_COLUMNS = [f.name for f in CONFORMED_TRADE_SCHEMA.fields]


def parse_frames(frames: DataFrame) -> DataFrame:
    """Every frame with ``is_object``: whether its text is one JSON object."""
    keep_last_of_repeated_members(frames.sparkSession)
    return frames.select("value", is_json_object("value").alias("is_object"))


def unwrap_envelope(frames: DataFrame) -> DataFrame:
    """Object frames with their trade: the ``data`` member when present (even when it is
    null or not an object), otherwise the whole frame, as JSON text."""
    out = with_trade_payload(frames)
    return out.where(F.col("_frame").isNotNull()).select(
        "value", "has_envelope", F.to_json(F.col("_trade")).alias("trade")
    )


def check_frames(frames: DataFrame) -> DataFrame:
    """Frames with the conformed trade columns and ``reject_reason`` (NULL if accepted)."""
    return with_contract(spread_for_cpu(frames))


def conform_trades(checked: DataFrame) -> DataFrame:
    """Accepted frames as six-field trades; repeated frames stay repeated."""
    return checked.where(F.col("reject_reason").isNull()).select(*CONFORMED_COLUMNS)


def split_rejects(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: accepted frames with their trade columns, and rejected
    frames unchanged with the first reason that applies."""
    accepted = checked.where(F.col("reject_reason").isNull())
    rejected = checked.where(F.col("reject_reason").isNotNull()).select("received_at", "value", "reject_reason")
    return accepted, rejected


def cast_trade_amounts(trades: DataFrame) -> DataFrame:
    """Symbol, raw price and quantity text and their doubles (bad text NULL, NaN kept)."""
    return trades.select(
        "symbol",
        "price_raw",
        "quantity_raw",
        decimal_text_to_double("price_raw").alias("price"),
        decimal_text_to_double("quantity_raw").alias("quantity"),
    )


def keyed_trades(trades: DataFrame) -> DataFrame:
    """Symbol and its message key (UTF-8 bytes, no trimming or case change)."""
    return trades.select("symbol", message_key("symbol").alias("key"))


def frame_reject_summary(checked: DataFrame) -> DataFrame:
    """Per connection and outcome (``accepted`` or a reject reason): frames delivered,
    repeats included, and distinct frame texts.

    The distinct count shuffles on ``(connection, outcome, digest of the text)``, which
    spreads a hot connection over many tasks and moves no text; the final count is then a small partial
    aggregation per connection.
    """
    outcome = F.coalesce(F.col("reject_reason"), F.lit(ACCEPTED)).alias("outcome")
    per_text = checked.groupBy("connection", outcome, F.sha2("value", 256).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("connection", "outcome").agg(
        F.sum("n").cast("bigint").alias("frames"),
        F.count(F.lit(1)).alias("distinct_frames"),
    )


def encode_avro(trades: DataFrame, schema_text: str) -> DataFrame:
    """Avro binary bodies (no header) of conformed trades under a registered schema.

    Built from Spark SQL expressions, so encoding stays in generated JVM code. The
    record's fields are taken from the trade columns by wire name.
    """
    fields = parse_record_schema(schema_text)
    by_wire = {wire: F.col(ours) for wire, ours in TRADE_FIELD_NAMES.items() if ours in trades.columns}
    missing = [f.name for f in fields if f.name not in by_wire and f.null_branch is None]
    if missing:
        raise ValueError(f"trades lack required fields {missing}")
    cols = {f.name: by_wire.get(f.name, F.lit(None).cast("string")) for f in fields}
    return with_avro_body(trades, cols, fields, "body").select("symbol", "trade_ms", "body")


def frame_payload(bodies: DataFrame, schema_id: int, body_col: str = "body") -> DataFrame:
    """Prefix bodies with the wire header: magic byte 0 and the 4-byte big-endian schema id."""
    rest = [c for c in bodies.columns if c != body_col]
    return bodies.select(*rest, F.concat(frame_header(schema_id), F.col(body_col)).alias("value"))


def to_messages(trades: DataFrame, schema_id: int, schema_text: str) -> DataFrame:
    """Keyed, framed topic messages of conformed trades: ``key`` (UTF-8 symbol) and ``value``."""
    fields = parse_record_schema(schema_text)
    by_wire = {wire: F.col(ours) for wire, ours in TRADE_FIELD_NAMES.items() if ours in trades.columns}
    cols = {f.name: by_wire.get(f.name, F.lit(None).cast("string")) for f in fields}
    framed = with_avro_body(trades, cols, fields, "_message", prefix=frame_header(schema_id))
    return framed.select(message_key("symbol").alias("key"), F.col("_message").alias("value"))


def ingest_outcomes(frames: DataFrame, schema_id: int, schema_text: str, partitions: int) -> DataFrame:
    """One row per frame for a single-pass split write: accepted frames carry ``key``,
    ``value`` and their topic ``partition``; rejected ones carry the frame text and
    ``reject_reason``. ``outcome`` is ``accepted`` or ``rejected``."""
    checked = check_frames(frames)
    ok = F.col("reject_reason").isNull()
    fields = parse_record_schema(schema_text)
    by_wire = {wire: F.col(ours) for wire, ours in TRADE_FIELD_NAMES.items() if ours in checked.columns}
    cols = {f.name: by_wire.get(f.name, F.lit(None).cast("string")) for f in fields}
    checked = with_avro_body(checked, cols, fields, "_message", prefix=frame_header(schema_id))
    key = message_key("symbol")
    return checked.select(
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(ok, F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")).alias("partition"),
        F.when(ok, key).alias("key"),
        F.when(ok, F.col("_message")).alias("value"),
        F.when(~ok, F.col("received_at")).alias("received_at"),
        F.when(~ok, F.col("value")).alias("frame"),
        "reject_reason",
    )
