"""A plain per-row Avro reader used as the reference in tests."""

import json

from tb_helpers import duck


class Short(Exception):
    pass


def read_long(buf, pos, max_bytes=10):
    acc = shift = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Short()
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            acc &= (1 << 64) - 1
            v = (acc >> 1) ^ -(acc & 1)
            return v, pos
    raise Short()


def read_record(buf, pos, schema):
    out = {}
    for f in json.loads(schema)["fields"]:
        t = f["type"]
        if isinstance(t, list):
            idx, pos = read_long(buf, pos, 5)
            if idx not in (0, 1):
                raise Short()
            if t[idx] == "null":
                out[f["name"]] = None
                continue
            t = t[idx]
        if t == "long":
            out[f["name"]], pos = read_long(buf, pos)
        elif t == "string":
            n, pos = read_long(buf, pos, 5)
            if n < 0 or pos + n > len(buf):
                raise Short()
            out[f["name"]] = buf[pos:pos + n].decode("utf-8", "surrogateescape")
            pos += n
    return out


def registry(tables):
    rows = duck(tables).execute(
        "SELECT schema_id, version, schema FROM schema_versions WHERE subject = 'market_trades-value' ORDER BY version"
    ).fetchall()
    return {sid: (ver, sch) for sid, ver, sch in rows}


def reference_decode(tables):
    reg = registry(tables)
    latest = [f["name"] for f in json.loads(reg[max(reg, key=lambda k: reg[k][0])][1])["fields"]]
    msgs = duck(tables).execute('SELECT partition, "offset", value FROM trade_messages').fetchall()
    out = []
    for part, off, value in msgs:
        value = bytes(value) if value is not None else None
        if value is None or len(value) < 5 or value[0] != 0:
            continue
        sid = int.from_bytes(value[1:5], "big")
        if sid not in reg:
            continue
        try:
            rec = read_record(value, 5, reg[sid][1])
        except Short:
            continue
        out.append((part, off, reg[sid][0]) + tuple(rec.get(n) for n in latest))
    return out




def reference_trades(tables):
    """Decoded topic trades as rows of
    (partition, offset, timestamp, symbol, price_raw, quantity_raw, trade_ms, event_ms)."""
    reg = registry(tables)
    msgs = duck(tables).execute('SELECT partition, "offset", timestamp, value FROM trade_messages').fetchall()
    out = []
    for part, off, ts, value in msgs:
        value = bytes(value) if value is not None else None
        if value is None or len(value) < 5 or value[0] != 0:
            continue
        sid = int.from_bytes(value[1:5], "big")
        if sid not in reg:
            continue
        try:
            rec = read_record(value, 5, reg[sid][1])
        except Short:
            continue
        out.append((part, off, ts, rec["s"], rec["p"], rec["q"], rec["T"], rec["E"]))
    return out


def duck_with_trades(tables):
    """A DuckDB connection with the tables and a ``topic_trades`` view of reference-decoded trades."""
    import pandas as pd

    con = duck(tables)
    df = pd.DataFrame(reference_trades(tables),
                      columns=["partition", "offset", "timestamp", "symbol", "price_raw", "quantity_raw", "trade_ms",
                               "event_ms"])
    con.register("topic_trades_raw", df)
    return con
