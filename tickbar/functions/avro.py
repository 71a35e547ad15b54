"""Avro binary encoding of flat records, for topic message bodies.

Encoding is a Spark SQL expression: zig-zag varints are built from bit operations and
concatenated with UTF-8 text, so it runs in generated JVM code. Decoding is sequential
within a body (each field's position depends on the previous field's length), which
SQL expresses poorly; it runs per Arrow batch as vectorized NumPy over all rows of the
batch at once (one pass per field, never a Python loop per row), inside ``mapInArrow``
so Spark still partitions and schedules the work.

Supported record fields: ``string``, ``bytes``, ``int``, ``long``, ``boolean``,
``float``, ``double`` and two-branch unions of ``null`` with one of those. A body that
ends early, has a negative length, an over-long varint or an invalid union index does
not decode; all of its fields are NULL. Bytes after the last field are ignored.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMITIVES = ("string", "bytes", "int", "long", "boolean", "float", "double")

SPARK_TYPES = {
    "string": T.StringType(),
    "bytes": T.BinaryType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "boolean": T.BooleanType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
}


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str  # one of PRIMITIVES
    null_branch: int | None = None  # index of "null" in a two-branch union, else None


def parse_record_schema(schema_json: str) -> list[AvroField]:
    """Fields of a flat Avro record schema, in order."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    fields = []
    for f in schema["fields"]:
        t = f["type"]
        if isinstance(t, dict):
            t = t.get("type")
        if isinstance(t, list):
            branches = [b if isinstance(b, str) else b.get("type") for b in t]
            if len(branches) != 2 or "null" not in branches:
                raise ValueError(f"unsupported union in field {f['name']}: {t}")
            null_at = branches.index("null")
            kind = branches[1 - null_at]
            if kind not in PRIMITIVES:
                raise ValueError(f"unsupported type in field {f['name']}: {kind}")
            fields.append(AvroField(f["name"], kind, null_at))
        elif t in PRIMITIVES:
            fields.append(AvroField(f["name"], t))
        else:
            raise ValueError(f"unsupported type in field {f['name']}: {t}")
    return fields


# ---------------------------------------------------------------------------
# Encoding (Spark SQL expressions)
# ---------------------------------------------------------------------------


def _zigzag(value: Column) -> Column:
    x = value.cast("bigint")
    return F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))


def _varint_length(zz: Column) -> Column:
    """Bytes needed for a zig-zag value: its bit length (``bin`` prints a negative long
    in all 64 bits, right for the unsigned reading) in groups of seven."""
    return F.greatest(F.lit(1), F.ceil(F.length(F.bin(zz)) / 7).cast("int"))


def _varint_bytes(zz: Column, n: Column) -> Column:
    """The ``n`` varint bytes of a zig-zag value: bytes 0-7 packed into one long and
    bytes 8-9 into another, each printed once in hex, cut to ``2 * n`` digits."""

    def byte(k: int) -> Column:
        group = F.shiftrightunsigned(zz, 7 * k).bitwiseAND(F.lit(0x7F))
        return F.when(F.lit(k) < n - 1, group.bitwiseOR(F.lit(0x80))).otherwise(group)

    head = byte(0)
    for k in range(1, 8):
        head = F.shiftleft(head, 8).bitwiseOR(byte(k))
    tail = F.shiftleft(byte(8), 8).bitwiseOR(byte(9))
    digits = F.concat(F.lpad(F.hex(head), 16, "0"), F.lpad(F.hex(tail), 4, "0"))
    return F.unhex(digits.substr(F.lit(1), n * 2))


def zigzag_varint(value: Column) -> Column:
    """Avro ``long`` encoding of a bigint column: zig-zag, then 7-bit little-endian groups."""
    zz = _zigzag(value)
    return _varint_bytes(zz, _varint_length(zz))


def encode_string(text: Column) -> Column:
    """Avro ``string`` encoding: the UTF-8 byte length as a zig-zag varint, then the bytes."""
    raw = F.encode(text, "UTF-8")
    return F.concat(zigzag_varint(F.octet_length(raw)), raw)


def encode_field(value: Column, field: AvroField) -> Column:
    """Avro encoding of one field's value; a nullable field is prefixed by its union branch."""
    kind = field.kind
    if kind == "string":
        body = encode_string(value)
    elif kind == "bytes":
        body = F.concat(zigzag_varint(F.octet_length(value)), value)
    elif kind in ("int", "long"):
        body = zigzag_varint(value)
    elif kind == "boolean":
        body = F.when(value, F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))
    else:
        raise ValueError(f"encoding {kind} is not supported")
    if field.null_branch is None:
        return body
    null_idx = F.unhex(F.lit("%02X" % (2 * field.null_branch)))
    value_idx = F.unhex(F.lit("%02X" % (2 * (1 - field.null_branch))))
    return F.when(value.isNull(), null_idx).otherwise(F.concat(value_idx, body))


def encode_record(columns: dict[str, Column], fields: list[AvroField]) -> Column:
    """Avro binary body of a record: the fields' encodings concatenated in schema order.

    ``columns`` maps each schema field name to the column holding its value. A NULL in
    a non-union field makes the body NULL (the record cannot be written). For wide
    records prefer ``with_avro_body``, which keeps the generated code small.
    """
    return F.concat(*[encode_field(columns[f.name], f) for f in fields])


def with_avro_body(df: DataFrame, columns: dict[str, Column], fields: list[AvroField], out_col: str = "body",
                   prefix: Column | None = None) -> DataFrame:
    """Add the Avro body of each row (optionally after a ``prefix``) as ``out_col``.

    Runs in two projections: the first computes each field's raw bytes or zig-zag
    value and its varint byte count, the second assembles the bytes. Each field's
    expressions then read plain columns, which keeps every generated method small.
    """
    staged = []
    parts = []
    for i, f in enumerate(fields):
        value = columns[f.name]
        if f.kind in ("string", "bytes"):
            raw = F.encode(value, "UTF-8") if f.kind == "string" else value
            staged += [raw.alias(f"_raw{i}"), _zigzag(F.octet_length(raw)).alias(f"_zz{i}")]
            payload = lambda i=i: F.concat(_varint_bytes(F.col(f"_zz{i}"), F.col(f"_n{i}")), F.col(f"_raw{i}"))
        elif f.kind in ("int", "long"):
            staged += [_zigzag(value).alias(f"_zz{i}")]
            payload = lambda i=i: _varint_bytes(F.col(f"_zz{i}"), F.col(f"_n{i}"))
        elif f.kind == "boolean":
            staged += [value.alias(f"_b{i}")]
            payload = lambda i=i: F.when(F.col(f"_b{i}"), F.unhex(F.lit("01"))).otherwise(F.unhex(F.lit("00")))
        else:
            raise ValueError(f"encoding {f.kind} is not supported")
        if f.null_branch is not None:
            staged.append(value.isNull().alias(f"_null{i}"))
            null_idx = F.unhex(F.lit("%02X" % (2 * f.null_branch)))
            value_idx = F.unhex(F.lit("%02X" % (2 * (1 - f.null_branch))))
            parts.append(lambda i=i, payload=payload, null_idx=null_idx, value_idx=value_idx: F.when(
                F.col(f"_null{i}"), null_idx).otherwise(F.concat(value_idx, payload())))
        else:
            parts.append(payload)
    base = df.select("*", *staged)
    with_n = base.select("*", *[_varint_length(F.col(f"_zz{i}")).alias(f"_n{i}")
                                for i, f in enumerate(fields) if f.kind != "boolean"])
    body = F.concat(*([prefix] if prefix is not None else []), *[p() for p in parts])
    temps = [c for c in with_n.columns if c not in df.columns]
    return with_n.select("*", body.alias(out_col)).drop(*temps)


def frame_header(schema_id: int | Column) -> Column:
    """Wire header: a zero magic byte and the schema id as 4 big-endian bytes."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.concat(F.unhex(F.lit("00")), F.unhex(F.lpad(F.hex(sid.cast("bigint")), 8, "0")))


# ---------------------------------------------------------------------------
# Decoding (vectorized over an Arrow batch)
# ---------------------------------------------------------------------------


def _read_varint(np, data, pos, end, ok, max_bytes):
    n = len(pos)
    acc = np.zeros(n, dtype=np.uint64)
    active = ok.copy()
    for i in range(max_bytes):
        inside = pos < end
        ok &= ~(active & ~inside)
        active &= inside
        if not active.any():
            break
        b = np.zeros(n, dtype=np.uint64)
        b[active] = data[pos[active]]
        acc |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * i), np.uint64(0))
        pos = pos + active
        active &= b >= np.uint64(0x80)
    ok &= ~active
    signed = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
    return signed, pos, ok


def _gather(np, data, starts, lengths):
    offsets = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total == 0:
        return offsets.astype(np.int32), np.zeros(0, dtype=np.uint8)
    idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
    return offsets.astype(np.int32), data[idx]


def decode_arrow_bodies(values, fields: list[AvroField], skip: int, rows_mask=None):
    """Decode a pyarrow binary array of bodies (after ``skip`` header bytes).

    Returns ``(ok, arrays)``: a NumPy bool mask of rows that decoded, and one pyarrow
    array per field (NULL where the row did not decode or the union held null).
    """
    import numpy as np
    import pyarrow as pa

    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_large_binary(values.type):
        values = values.cast(pa.binary())
    n = len(values)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32, count=n + 1, offset=values.offset * 4).astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    begin = offsets[:-1]
    end = offsets[1:]
    ok = valid & (end - begin >= skip)
    if rows_mask is not None:
        ok &= rows_mask
    pos = np.where(ok, begin + skip, end)

    parts = []  # (field, kind, payload, present_mask)
    for f in fields:
        present = ok.copy()
        if f.null_branch is not None:
            idx, pos, ok = _read_varint(np, data, pos, end, ok, 5)
            ok &= (idx == 0) | (idx == 1)
            present = ok & (idx != f.null_branch)
        if f.kind in ("string", "bytes"):
            length, new_pos, ok2 = _read_varint(np, data, pos, end, ok & present, 5)
            ok2 &= (length >= 0) & (new_pos + np.maximum(length, 0) <= end)
            ok = ok & (~present | ok2)
            start = new_pos
            pos = np.where(present & ok, new_pos + np.maximum(length, 0), pos)
            parts.append((f, start, np.where(present, length, 0), present))
        elif f.kind in ("int", "long"):
            value, new_pos, ok2 = _read_varint(np, data, pos, end, ok & present, 5 if f.kind == "int" else 10)
            ok = ok & (~present | ok2)
            pos = np.where(present & ok, new_pos, pos)
            if f.kind == "int":
                value = value.astype(np.int32)
            parts.append((f, value, None, present))
        elif f.kind == "boolean":
            fits = pos + 1 <= end
            ok = ok & (~present | fits)
            b = np.zeros(n, dtype=np.uint8)
            take = present & ok
            b[take] = data[pos[take]]
            pos = np.where(take, pos + 1, pos)
            parts.append((f, b == 1, None, present))
        else:
            width = 4 if f.kind == "float" else 8
            fits = pos + width <= end
            ok = ok & (~present | fits)
            take = present & ok
            raw = np.zeros((n, width), dtype=np.uint8)
            if take.any():
                raw[take] = data[pos[take][:, None] + np.arange(width)]
            value = raw.view("<f4" if width == 4 else "<f8").reshape(n)
            pos = np.where(take, pos + width, pos)
            parts.append((f, value, None, present))

    arrays = []
    for f, payload, extra, present in parts:
        keep = present & ok
        mask = pa.array(~keep, type=pa.bool_())
        if f.kind in ("string", "bytes"):
            lengths = np.where(keep, extra, 0)
            offs, raw = _gather(np, data, np.where(keep, payload, 0), lengths)
            typ = pa.string() if f.kind == "string" else pa.binary()
            validity = pa.array(keep, type=pa.bool_()).buffers()[1]
            arr = pa.Array.from_buffers(typ, n, [validity, pa.py_buffer(offs.tobytes()), pa.py_buffer(raw.tobytes())])
            arrays.append(arr)
        else:
            typ = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "float": pa.float32(),
                   "double": pa.float64()}[f.kind]
            arrays.append(pa.array(payload, type=typ, mask=mask.to_numpy(zero_copy_only=False)))
    return ok, arrays


def decode_bodies(
    frame: DataFrame,
    value_col: str,
    schemas: dict[int, str],
    target_fields: list[str],
    rename: dict[str, str] | None = None,
    keep: list[str] | None = None,
    schema_id_col: str | None = None,
    skip: int = 5,
) -> DataFrame:
    """Decode Avro bodies held in ``value_col`` starting ``skip`` bytes in.

    ``schemas`` maps a schema id to its schema text. With ``schema_id_col``, each row
    is read with the schema its id names (rows with other ids do not decode); without
    it, ``schemas`` must hold one schema used for every row. Output: the ``keep``
    columns, one column per name in ``target_fields`` (renamed by ``rename``; NULL when
    the writer's schema lacks the field) and ``decoded``, true when the whole record
    was read.
    """
    keep = list(keep or [])
    rename = dict(rename or {})
    parsed = {int(k): parse_record_schema(v) for k, v in schemas.items()}
    if schema_id_col is None and len(parsed) != 1:
        raise ValueError("without a schema id column exactly one schema is needed")
    kinds: dict[str, str] = {}
    for fields in parsed.values():
        for f in fields:
            if f.name in target_fields:
                if kinds.setdefault(f.name, f.kind) != f.kind:
                    raise ValueError(f"field {f.name} changes type between versions")
    for name in target_fields:
        if name not in kinds:
            raise ValueError(f"field {name} is in no schema")
    _ship_with_tasks()
    inputs = list(dict.fromkeys([*keep, value_col, *([schema_id_col] if schema_id_col else [])]))
    in_schema = frame.select(*inputs).schema
    out_fields = [in_schema[c] for c in keep]
    out_fields += [T.StructField(rename.get(n, n), SPARK_TYPES[kinds[n]]) for n in target_fields]
    out_fields.append(T.StructField("decoded", T.BooleanType(), False))
    out_schema = T.StructType(out_fields)
    target = list(target_fields)
    single = None if schema_id_col else next(iter(parsed.values()))

    def decode_batches(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            values = batch.column(value_col)
            n = batch.num_rows
            if single is not None:
                plans = [(None, single)]
            else:
                plans = [(sid, flds) for sid, flds in parsed.items()]
            ok_all = np.zeros(n, dtype=bool)
            columns = {name: None for name in target}
            for sid, flds in plans:
                mask = None
                if sid is not None:
                    id_arr = batch.column(schema_id_col)
                    mask = (pc.fill_null(pc.equal(id_arr, pa.scalar(sid, id_arr.type)), False)).to_numpy(zero_copy_only=False)
                    if not mask.any():
                        continue
                ok, arrays = decode_arrow_bodies(values, flds, skip, mask)
                ok_all |= ok
                by_name = {f.name: a for f, a in zip(flds, arrays)}
                for name in target:
                    if name in by_name:
                        columns[name] = by_name[name] if columns[name] is None else pc.coalesce(columns[name], by_name[name])
            out = [batch.column(c) for c in keep]
            for name in target:
                col = columns[name]
                if col is None:
                    col = pa.nulls(n, type=_arrow_type(kinds[name]))
                out.append(col)
            out.append(pa.array(ok_all, type=pa.bool_()))
            yield pa.RecordBatch.from_arrays(out, names=[f.name for f in out_schema.fields])

    from ..session import spread_for_cpu

    return spread_for_cpu(frame.select(*inputs)).mapInArrow(
        decode_batches, out_schema
    )


def _ship_with_tasks() -> None:
    """Send this module's decoder to Python workers by value, so executors need no
    installed copy of the package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _arrow_type(kind: str):
    import pyarrow as pa

    return {"string": pa.string(), "bytes": pa.binary(), "int": pa.int32(), "long": pa.int64(),
            "boolean": pa.bool_(), "float": pa.float32(), "double": pa.float64()}[kind]
