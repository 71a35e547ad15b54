"""Fixed schemas of the data model. Nothing here is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a stored bar, in table order.
BAR_COLUMNS = [
    "window_start",
    "window_end",
    "symbol",
    "average_price",
    "total_volume",
    "high_price",
    "low_price",
    "price_swing_pct",
    "is_anomaly",
    "asset_name",
    "category",
]

BAR_KEY = ["window_start", "symbol"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("price_swing_pct", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# A stored bar row as written by one micro-batch of the sink.
BAR_VERSION_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

# Landed feed frames: one text frame per row.
FRAME_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("connection", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The trade topic as a consumer reads it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Registered schema versions (a dump of a schema registry).
SCHEMA_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("schema", T.StringType()),
    ]
)

# The asset dimension: all text, as read from a headered CSV.
METADATA_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("asset_name", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

# Wire field names of the trade record and the column names used here. The wire
# names `e` and `E` differ only by case, so they are renamed at the boundary.
TRADE_FIELD_NAMES = {
    "e": "event_type",
    "E": "event_ms",
    "s": "symbol",
    "p": "price_raw",
    "q": "quantity_raw",
    "T": "trade_ms",
    "venue": "venue",
}

CONFORMED_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price_raw", T.StringType()),
        T.StructField("quantity_raw", T.StringType()),
        T.StructField("trade_ms", T.LongType()),
    ]
)
