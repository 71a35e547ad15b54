"""Jobs over landed feed frames: reading, checking and conforming them to the trade contract.

Each job takes a session and the folder holding ``trade_frames.parquet``. The ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ingest as ig
from ..session import new_run_dir, table_path
from ..sources.frames import read_frames as _read_frames


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_frames(spark, table_path(tables_dir, "trade_frames"))


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.check_frames(_frames(spark, tables_dir))


def _duck_long(member: str) -> str:
    path = f"'$.{member}'"
    text = f"json_extract_string(trade, {path})"
    return (
        f"(CASE json_type(trade, {path}) "
        f"WHEN 'BIGINT' THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN 'UBIGINT' THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT) "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END "
        f"END)"
    )


def _duck_text(member: str) -> str:
    path = f"'$.{member}'"
    return (
        f"(CASE json_type(trade, {path}) WHEN 'NULL' THEN '' "
        f"WHEN 'VARCHAR' THEN json_extract_string(trade, {path}) "
        f"ELSE CAST(json_extract(trade, {path}) AS VARCHAR) END)"
    )


_ALL_MEMBERS = " AND ".join(f"json_exists(trade, '$.{m}')" for m in ["e", "E", "s", "p", "q", "T"])

# The trade contract over every frame, as DuckDB SQL: reject_reason is NULL when accepted.
FRAME_CONTRACT_SQL = f"""
WITH f AS (
  SELECT received_at, connection, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM trade_frames),
p AS (SELECT *, CASE WHEN is_object THEN json_exists(value, '$.data') ELSE false END AS has_envelope FROM f),
t AS (SELECT *, CASE WHEN has_envelope THEN json_extract(value, '$.data')
                     WHEN is_object THEN CAST(value AS JSON) END AS trade FROM p),
c AS (
  SELECT received_at, connection, value, is_object, has_envelope, trade,
    CASE WHEN NOT is_object THEN 'not_object'
         WHEN json_type(trade) <> 'OBJECT' THEN 'bad_payload'
         WHEN NOT ({_ALL_MEMBERS}) THEN 'missing_field'
         WHEN json_type(trade, '$.s') <> 'VARCHAR' THEN 'null_symbol'
         WHEN {_duck_long('E')} IS NULL OR {_duck_long('T')} IS NULL THEN 'bad_time'
    END AS reject_reason
  FROM t)
SELECT received_at, connection, value, is_object, has_envelope, trade, reject_reason,
       CASE WHEN reject_reason IS NULL THEN {_duck_text('e')} END AS event_type,
       CASE WHEN reject_reason IS NULL THEN {_duck_long('E')} END AS event_ms,
       CASE WHEN reject_reason IS NULL THEN json_extract_string(trade, '$.s') END AS symbol,
       CASE WHEN reject_reason IS NULL THEN {_duck_text('p')} END AS price_raw,
       CASE WHEN reject_reason IS NULL THEN {_duck_text('q')} END AS quantity_raw,
       CASE WHEN reject_reason IS NULL THEN {_duck_long('T')} END AS trade_ms
FROM c
"""

_CONTRACT = f"WITH contract AS ({FRAME_CONTRACT_SQL})"

# Decimal text to double in DuckDB, with the same acceptance rule as the job.
_DUCK_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _duck_amount(col: str) -> str:
    return (f"(CASE WHEN {col} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({col}, '{_DUCK_DECIMAL}') THEN TRY_CAST({col} AS DOUBLE) END)")


READ_FRAMES_SQL = "SELECT received_at, connection, value FROM trade_frames"


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed frame as ``received_at, connection, value``, text unchanged."""
    return _frames(spark, tables_dir)


PARSE_FRAMES_SQL = f"{_CONTRACT} SELECT value, is_object FROM contract"


def parse_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame with whether its whole text is one JSON object."""
    return ig.parse_frames(_frames(spark, tables_dir))


UNWRAP_ENVELOPE_SQL = f"{_CONTRACT} SELECT value, has_envelope, CAST(trade AS VARCHAR) AS trade FROM contract WHERE is_object"


def unwrap_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object frames with their trade: the ``data`` member when present, else the frame."""
    return ig.unwrap_envelope(_frames(spark, tables_dir))


CONFORM_TRADES_SQL = f"""{_CONTRACT}
SELECT event_type, event_ms, symbol, price_raw, quantity_raw, trade_ms FROM contract WHERE reject_reason IS NULL
"""


def conform_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted frames as six-field trades (text and integer columns), repeats kept."""
    return ig.conform_trades(_checked(spark, tables_dir))


SPLIT_REJECTS_SQL = f"{_CONTRACT} SELECT received_at, value, reject_reason FROM contract WHERE reject_reason IS NOT NULL"


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected frames with their reason, written to a quarantine folder and read back."""
    target = new_run_dir(spark, "frame-quarantine")
    ig.split_rejects(_checked(spark, tables_dir))[1].write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


CAST_AMOUNTS_SQL = f"""{_CONTRACT}
SELECT symbol, price_raw, quantity_raw, {_duck_amount('price_raw')} AS price, {_duck_amount('quantity_raw')} AS quantity
FROM contract WHERE reject_reason IS NULL
"""


def cast_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trades' price and quantity text and their doubles (bad text NULL, NaN kept)."""
    return ig.cast_trade_amounts(ig.conform_trades(_checked(spark, tables_dir)))


MESSAGE_KEY_SQL = f"{_CONTRACT} SELECT symbol, encode(symbol) AS key FROM contract WHERE reject_reason IS NULL"


def message_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trades' symbol and its message key (UTF-8 bytes, unchanged)."""
    return ig.keyed_trades(ig.conform_trades(_checked(spark, tables_dir)))


FRAME_REJECT_SUMMARY_SQL = f"""{_CONTRACT}
SELECT connection, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS frames, count(DISTINCT value) AS distinct_frames
FROM contract GROUP BY ALL
"""


def frame_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per connection and outcome: frames delivered and distinct frame texts."""
    return ig.frame_reject_summary(_checked(spark, tables_dir))
