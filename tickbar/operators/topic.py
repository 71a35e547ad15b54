"""Topic messages to trades: wire header, schema registry, Avro decoding and quarantine.

A message value is a zero magic byte, a 4-byte big-endian schema id and an Avro body
written with that registered schema. The registry is a small table of
``(subject, version, schema_id, schema)``; it is read once per job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import decimal_text_to_double
from ..functions.avro import decode_bodies, frame_header, parse_record_schema, with_avro_body
from ..schemas import TRADE_FIELD_NAMES

HEADER_BYTES = 5


def value_subject(topic: str) -> str:
    """Registry subject holding a topic's value schemas: ``<topic>-value``."""
    return f"{topic}-value"


def unframe_payload(messages: DataFrame) -> DataFrame:
    """Split values into ``magic``, ``schema_id`` (unsigned big-endian) and ``body``.

    The header is reported, not checked. Values that are NULL or shorter than five
    bytes give NULL for all three.
    """
    v = F.col("value")
    framed = F.octet_length(v) >= HEADER_BYTES
    return messages.select(
        "partition",
        "offset",
        F.when(framed, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int")).alias("magic"),
        F.when(framed, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")).alias("schema_id"),
        F.when(framed, v.substr(F.lit(HEADER_BYTES + 1), F.octet_length(v) - HEADER_BYTES)).alias("body"),
    )


def subject_versions(registry: DataFrame, topic: str) -> list:
    """All registered versions of the topic's value subject, oldest first (a handful of rows)."""
    rows = registry.where(F.col("subject") == value_subject(topic)).select(
        "subject", "version", "schema_id", "schema"
    ).distinct().orderBy("version").collect()
    return rows


def latest_schema(registry: DataFrame, topic: str) -> DataFrame:
    """The newest registered schema of ``<topic>-value``; fails when the subject is unknown."""
    subject = value_subject(topic)
    rows = registry.where(F.col("subject") == subject)
    newest = rows.groupBy("subject").agg(F.max_by(F.struct("version", "schema_id", "schema"), "version").alias("r"))
    out = newest.select("subject", "r.version", "r.schema_id", "r.schema")
    if out.limit(1).count() == 0:
        raise LookupError(f"no schema registered under subject {subject!r}")
    return out


def _trade_targets(schema_text: str) -> list[str]:
    return [f.name for f in parse_record_schema(schema_text)]


def decode_avro(messages: DataFrame, schema_text: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode every body (value from byte 5, header unchecked) with one schema.

    Fields come out renamed (``e`` -> ``event_type`` ...). Bodies that do not fit the
    schema give NULL fields instead of failing the job.
    """
    names = _trade_targets(schema_text)
    out = decode_bodies(messages, "value", {0: schema_text}, names, rename=TRADE_FIELD_NAMES, keep=list(keep))
    return out.select(*keep, *[TRADE_FIELD_NAMES.get(n, n) for n in names])


def with_header(messages: DataFrame) -> DataFrame:
    """Add ``magic``, ``header_schema_id`` (NULL for NULL or short values) and ``value_len``."""
    v = F.col("value")
    framed = F.octet_length(v) >= HEADER_BYTES
    return (
        messages.withColumn("magic", F.when(framed, F.conv(F.hex(F.substring(v, 1, 1)), 16, 10).cast("int")))
        .withColumn("header_schema_id", F.when(framed, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")))
        .withColumn("value_len", F.octet_length(v))
    )


def decode_versions(messages: DataFrame, registry: DataFrame, topic: str,
                    keep: tuple[str, ...] = ("partition", "offset"), only_decoded: bool = True) -> DataFrame:
    """Read each message with the registered version its header names.

    Columns are the latest version's fields, renamed; fields the writer's version lacks
    are NULL. ``schema_version`` is the writer's version. Messages whose header is not
    a registered version of ``<topic>-value`` (or whose magic byte is not 0), or whose
    body does not decode, are left out unless ``only_decoded`` is false; then
    ``decoded`` tells them apart and ``keep`` may also name ``magic``,
    ``header_schema_id`` and ``value_len``.
    """
    versions = subject_versions(registry, topic)
    if not versions:
        raise LookupError(f"no schema registered under subject {value_subject(topic)!r}")
    names = _trade_targets(versions[-1]["schema"])
    by_id = {int(r["schema_id"]): r["schema"] for r in versions}
    version_of = {int(r["schema_id"]): int(r["version"]) for r in versions}
    headed = with_header(messages).withColumn(
        "_decode_id", F.when(F.col("magic") == 0, F.col("header_schema_id"))
    )
    keep_cols = list(keep) + ["_decode_id"]
    decoded = decode_bodies(headed, "value", by_id, names, rename=TRADE_FIELD_NAMES, keep=keep_cols,
                            schema_id_col="_decode_id")
    version_map = F.create_map(*[x for sid, ver in version_of.items() for x in (F.lit(sid), F.lit(ver))])
    out = decoded.withColumn("schema_version", F.when(F.col("decoded"), version_map[F.col("_decode_id")]))
    if only_decoded:
        out = out.where(F.col("decoded"))
    cols = list(keep) + ["schema_version"] + [TRADE_FIELD_NAMES.get(n, n) for n in names]
    return out.select(*cols, *([] if only_decoded else ["decoded"]))


def typed_trades(decoded: DataFrame) -> DataFrame:
    """Decoded trades with ``price``/``quantity`` doubles (bad text NULL, NaN kept) and
    ``trade_timestamp`` from ``trade_ms`` to the millisecond."""
    extra = [c for c in ("partition", "offset", "timestamp", "landing") if c in decoded.columns]
    return decoded.select(
        *extra,
        "symbol",
        decimal_text_to_double("price_raw").alias("price"),
        decimal_text_to_double("quantity_raw").alias("quantity"),
        F.timestamp_millis(F.col("trade_ms")).alias("trade_timestamp"),
        "event_ms",
        "trade_ms",
    )


def upgrade_messages(messages: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """Messages rewritten under the newest version of the topic's value schema.

    Fields that a message's own version lacks get the default that the newest one states.
    Messages that don't decode keep their value and have ``decoded`` false.
    """
    versions = subject_versions(registry, topic)
    keep = ("partition", "offset", "key", "value")
    read = decode_versions(messages, registry, topic, keep=keep, only_decoded=False)
    newest = versions[-1]
    fields, columns = parse_record_schema(newest["schema"]), {}
    names = {int(v["version"]): {f.name for f in parse_record_schema(v["schema"])} for v in versions}
    defaults = {f["name"]: f["default"] for f in json.loads(newest["schema"])["fields"] if "default" in f}
    for field in fields:
        value = F.col(TRADE_FIELD_NAMES.get(field.name, field.name))
        lacking = [version for version, known in names.items() if field.name not in known]
        if lacking and field.name not in defaults:
            raise ValueError(f"field {field.name!r} is new and has no default")
        columns[field.name] = F.when(F.col("schema_version").isin(lacking), F.lit(defaults[field.name])).otherwise(value) if lacking else value
    framed = with_avro_body(read, columns, fields, "_message", prefix=frame_header(int(newest["schema_id"])))
    return framed.select("partition", "offset", "key", F.when(F.col("decoded"), F.col("_message")).otherwise(F.col("value")).alias("value"), "decoded")


def undecodable_messages(messages: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """Messages that cannot become trades, with the first reason that applies:
    ``null_value``, ``short_value``, ``bad_magic``, ``unknown_schema``, ``bad_body``.

    One pass: the header checks and the decode attempt come out of the same scan.
    """
    known = [int(r["schema_id"]) for r in subject_versions(registry, topic)]
    checked = decode_versions(messages, registry, topic, only_decoded=False,
                              keep=("partition", "offset", "magic", "header_schema_id", "value_len"))
    reason = (
        F.when(F.col("value_len").isNull(), F.lit("null_value"))
        .when(F.col("value_len") < HEADER_BYTES, F.lit("short_value"))
        .when(F.col("magic") != 0, F.lit("bad_magic"))
        .when(~F.col("header_schema_id").isin(known), F.lit("unknown_schema"))
        .when(~F.col("decoded"), F.lit("bad_body"))
    )
    return checked.select(
        "partition", "offset", F.col("header_schema_id").alias("schema_id"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def schema_id_census(messages: DataFrame, registry: DataFrame, topic: str) -> DataFrame:
    """Messages per header schema id (NULL for NULL or short values): registered
    subject and version, how many decode as trades, first and last message time.

    Counted map-side per id before the shuffle, so the id most producers use is not a
    hot key. An id registered under several subjects counts as the topic's own, or else as
    the first by name.
    """
    checked = decode_versions(messages, registry, topic, only_decoded=False,
                              keep=("header_schema_id", "timestamp"))
    per_id = checked.groupBy(F.col("header_schema_id").alias("schema_id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("decoded")).alias("decoded"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    own_first = F.struct(F.col("subject") != value_subject(topic), "subject", "version")
    ids = registry.groupBy(F.col("schema_id").cast("bigint").alias("schema_id")).agg(
        F.min_by("subject", own_first).alias("subject"), F.min_by("version", own_first).alias("version")
    )
    out = per_id.join(F.broadcast(ids) if ids.limit(100_001).count() <= 100_000 else ids, "schema_id", "left")
    return out.select("schema_id", "subject", "version", "messages", "decoded", "first_time", "last_time")


def flatten_record(decoded: DataFrame, struct_col: str = "data") -> DataFrame:
    """Expand a decoded record struct (as ``from_avro`` returns it) into columns named
    as here (``e`` -> ``event_type`` ...), matching fields by position so the wire names
    ``e`` and ``E`` never meet in one case-insensitive namespace."""
    fields = decoded.schema[struct_col].dataType.fields
    rest = [c for c in decoded.columns if c != struct_col]
    names = [TRADE_FIELD_NAMES.get(f.name, f.name) for f in fields]
    target = ", ".join(f"{n}: {f.dataType.simpleString()}" for n, f in zip(names, fields))
    return decoded.select(*rest, F.col(struct_col).cast(f"struct<{target}>").alias(struct_col)).select(
        *rest, f"{struct_col}.*"
    )
