"""Reading a topic whose schema changed types, names and enum symbols as one table.

Every registered version is resolved to the newest one by the rules of the Avro
specification: numbers widen, fields match by name or alias, missing ones take their
default, and enum symbols match by name.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.avro import decode_bodies
from .topic import HEADER_BYTES, subject_versions, value_subject, with_header

#: Types that a written number may be read as, with the Spark type of each.
WIDER = {"int": ("int", "long", "float", "double"), "long": ("long", "float", "double"), "float": ("float", "double"), "double": ("double",)}
SPARK_NAMES = {"int": "int", "long": "bigint", "float": "float", "double": "double", "string": "string", "bytes": "binary", "boolean": "boolean", "enum": "string"}


def plain_type(field: dict) -> tuple[dict, bool]:
    """The type of a field as a dictionary, and whether it may be null."""
    kind, nullable = field["type"], isinstance(field["type"], list)
    if nullable:
        kind = next(k for k in kind if k != "null")
    return (kind if isinstance(kind, dict) else {"type": kind}), nullable


def body_schema(schema: str, prefix: str) -> str:
    """The schema with its fields named by position, and enums as the numbers that stand in a body."""
    fields = []
    for at, field in enumerate(json.loads(schema)["fields"]):
        kind, nullable = plain_type(field)
        name = "int" if kind["type"] == "enum" else kind["type"]
        branches = ["null" if k == "null" else name for k in field["type"]] if nullable else name
        fields.append({"name": f"{prefix}{at}", "type": branches})
    return json.dumps({"type": "record", "name": "Body", "fields": fields})


def symbol_of(index: Column, symbols: list[str]) -> Column:
    return F.get(F.array(*map(F.lit, symbols)), index)


def resolve_field(field: dict, written: list[dict], prefix: str) -> Column:
    """A field of the newest schema from the columns of one older version."""
    kind, _ = plain_type(field)
    names = [field["name"], *field.get("aliases", [])]
    at = next((k for name in names for k, old in enumerate(written) if old["name"] == name), None)
    spark_type = SPARK_NAMES[kind["type"]]
    if at is None:
        if "default" not in field:
            raise ValueError(f"field {field['name']!r} is new and has no default")
        return F.lit(field["default"]).cast(spark_type)
    column, old = F.col(f"{prefix}{at}"), plain_type(written[at])[0]
    if kind["type"] == "enum" and old["type"] == "enum":
        symbol = symbol_of(column, old["symbols"])
        return F.when(symbol.isNull() | symbol.isin(kind["symbols"]), symbol).otherwise(kind.get("default"))
    same = old["type"] == kind["type"] or {old["type"], kind["type"]} == {"string", "bytes"}
    if not same and kind["type"] not in WIDER.get(old["type"], ()):
        raise ValueError(f"field {field['name']!r} was {old['type']} and can't be read as {kind['type']}")
    return column.cast(spark_type)


def read_evolved(messages: DataFrame, registry: DataFrame, topic: str, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each message in the newest version of the topic's value schema, with its own ``schema_version``.

    ``reason`` says why a message doesn't decode, and is NULL for all others: ``null_value``,
    ``short_value``, ``bad_magic``, ``unknown_schema`` or ``bad_body`` (also for an enum number
    without a symbol, and for a null where the newest schema has none).
    """
    versions = subject_versions(registry, topic)
    if not versions:
        raise LookupError(f"no schema registered under subject {value_subject(topic)!r}")
    prefixes = {int(v["schema_id"]): f"v{v['version']}_" for v in versions}
    bodies = {int(v["schema_id"]): body_schema(v["schema"], prefixes[int(v["schema_id"])]) for v in versions}
    columns = [f["name"] for body in bodies.values() for f in json.loads(body)["fields"]]
    headed = with_header(messages).withColumn("_writer", F.when(F.col("magic") == 0, F.col("header_schema_id")))
    read = decode_bodies(headed, "value", bodies, columns, keep=[*keep, "magic", "header_schema_id", "value_len", "_writer"], schema_id_col="_writer")

    newest = json.loads(versions[-1]["schema"])["fields"]
    resolved, sound = {f["name"]: F.lit(None) for f in newest}, F.col("decoded")
    number = F.lit(None).cast("int")
    for v in versions:
        own, written, prefix = F.col("_writer") == int(v["schema_id"]), json.loads(v["schema"])["fields"], prefixes[int(v["schema_id"])]
        number = F.when(own, F.lit(int(v["version"]))).otherwise(number)
        for at, field in enumerate(written):
            if plain_type(field)[0]["type"] == "enum":
                index = F.col(f"{prefix}{at}")
                sound = sound & ~(own & index.isNotNull() & symbol_of(index, plain_type(field)[0]["symbols"]).isNull())
        for field in newest:
            value = resolve_field(field, written, prefix)
            resolved[field["name"]] = F.when(own, value).otherwise(resolved[field["name"]])
            if not plain_type(field)[1]:
                sound = sound & ~(own & value.isNull())
    reason = (
        F.when(F.col("value_len").isNull(), "null_value").when(F.col("value_len") < HEADER_BYTES, "short_value").when(F.col("magic") != 0, "bad_magic")
        .when(~F.col("header_schema_id").isin(list(bodies)), "unknown_schema").when(~sound, "bad_body")
    )
    return read.select(*keep, number.alias("schema_version"), *(c.alias(name) for name, c in resolved.items()), reason.alias("reason"))
