"""Topic decoding and encoding, checked against a plain per-row Avro reader and golden bytes."""

import json

import pytest
from pyspark.sql import functions as F

from tickbar.functions.avro import encode_record, frame_header, parse_record_schema
from tickbar.plans import ingest as ij
from tickbar.plans import topic as tj

from avro_reference import Short, read_record, reference_decode, registry
from tb_helpers import assert_same_rows, compare_with_sql, duck


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_versions_matches_plain_reader(spark, request, which):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in tj.decode_versions(spark, tables).collect()]
    assert_same_rows(got, reference_decode(tables))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_avro_single_schema(spark, request, which):
    tables = request.getfixturevalue(which)
    reg = registry(tables)
    latest = reg[max(reg, key=lambda k: reg[k][0])][1]
    fields = [f["name"] for f in json.loads(latest)["fields"]]
    expected = []
    for part, off, value in duck(tables).execute('SELECT partition, "offset", value FROM trade_messages').fetchall():
        rec = None
        if value is not None and len(value) >= 5:
            try:
                rec = read_record(bytes(value), 5, latest)
            except Short:
                rec = None
        expected.append((part, off) + tuple((rec or {}).get(n) for n in fields))
    got = [tuple(r) for r in tj.decode_avro(spark, tables).collect()]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_undecodable_messages_reasons(spark, request, which):
    tables = request.getfixturevalue(which)
    reg = registry(tables)
    expected = []
    for part, off, value in duck(tables).execute('SELECT partition, "offset", value FROM trade_messages').fetchall():
        value = bytes(value) if value is not None else None
        if value is None:
            expected.append((part, off, None, "null_value"))
            continue
        if len(value) < 5:
            expected.append((part, off, None, "short_value"))
            continue
        sid = int.from_bytes(value[1:5], "big")
        if value[0] != 0:
            expected.append((part, off, sid, "bad_magic"))
        elif sid not in reg:
            expected.append((part, off, sid, "unknown_schema"))
        else:
            try:
                read_record(value, 5, reg[sid][1])
            except Short:
                expected.append((part, off, sid, "bad_body"))
    got = [tuple(r) for r in tj.undecodable_messages(spark, tables).collect()]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_unframe_and_registry_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    compare_with_sql(tj.unframe_payload(spark, tables), tj.UNFRAME_PAYLOAD_SQL, tables)
    compare_with_sql(tj.latest_schema(spark, tables), tj.LATEST_SCHEMA_SQL, tables)
    compare_with_sql(tj.read_topic(spark, tables), tj.READ_TOPIC_SQL, tables)


def test_latest_schema_unknown_subject_fails(spark, sf01):
    with pytest.raises(LookupError):
        tj.latest_schema(spark, sf01, topic="no_such_topic")


def test_golden_bytes(spark):
    # A made-up trade and schema whose Avro bytes are known from the Avro specification.
    schema = json.dumps({"type": "record", "name": "T", "fields": [
        {"name": "e", "type": "string"}, {"name": "E", "type": "long"}, {"name": "s", "type": "string"},
        {"name": "p", "type": "string"}, {"name": "q", "type": "string"}, {"name": "T", "type": "long"}]})
    fields = parse_record_schema(schema)
    df = spark.createDataFrame([("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)],
                               "e string, E_ms bigint, s string, p string, q string, T_ms bigint")
    cols = {"e": F.col("e"), "E": F.col("E_ms"), "s": F.col("s"), "p": F.col("p"), "q": F.col("q"), "T": F.col("T_ms")}
    value = df.select(F.concat(frame_header(1), encode_record(cols, fields)).alias("v")).first().v
    assert bytes(value).hex().upper() == (
        "00" "00000001" "0A7472616465" "82D08FA59863" "06414141" "0C3130302E3530" "0232" "80D08FA59863")


LONGS = [(0, "00"), (-1, "01"), (1, "02"), (63, "7E"), (64, "8001"), (-64, "7F"), (-65, "8101"),
         (2 ** 63 - 1, "FEFFFFFFFFFFFFFFFF01"), (-(2 ** 63), "FFFFFFFFFFFFFFFFFF01")]


def test_long_and_string_encodings(spark):
    from tickbar.functions.avro import encode_string, zigzag_varint

    df = spark.createDataFrame([(v,) for v, _ in LONGS], "x bigint")
    got = [bytes(r.b).hex().upper() for r in df.select(zigzag_varint(F.col("x")).alias("b")).collect()]
    assert got == [h for _, h in LONGS]
    s = spark.createDataFrame([("",), ("é",)], "s string").select(encode_string(F.col("s")).alias("b")).collect()
    assert [bytes(r.b).hex().upper() for r in s] == ["00", "04C3A9"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_encode_round_trip(spark, request, which):
    """Bodies written by the encoder read back to exactly the conformed values."""
    tables = request.getfixturevalue(which)
    _, v1 = tj.subject_schema(spark, tables, 1)
    bodies = [(r.symbol, r.trade_ms, bytes(r.body)) for r in tj.encode_avro(spark, tables).collect()]
    conformed = duck(tables).execute(ij.CONFORM_TRADES_SQL).fetchall()
    decoded = []
    for sym, tms, body in bodies:
        rec = read_record(body, 0, v1)
        decoded.append((rec["e"], rec["E"], rec["s"], rec["p"], rec["q"], rec["T"]))
        assert (sym, tms) == (rec["s"], rec["T"])
    assert_same_rows(decoded, conformed)
    framed = tj.frame_payload(spark, tables).collect()
    assert all(bytes(r.value)[:5] == b"\x00\x00\x00\x00\x65" for r in framed)


def test_ingest_job_writes_topic_and_quarantine(spark, sf01):
    msgs = tj.ingest_frames_to_topic(spark, sf01).collect()
    conformed = duck(sf01).execute(ij.CONFORM_TRADES_SQL).fetchall()
    assert len(msgs) == len(conformed)
    _, v1 = tj.subject_schema(spark, sf01, 1)
    assert all(bytes(m.key) == read_record(bytes(m.value), 5, v1)["s"].encode() for m in msgs)


def test_write_topic_keeps_keys_together(spark, sf01):
    out = tj.write_topic(spark, sf01)
    per_key = out.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0
    n = duck(sf01).execute("SELECT count(*) FROM trade_messages WHERE key IS NOT NULL AND value IS NOT NULL").fetchone()[0]
    assert out.count() == n
    assert out.agg(F.min("partition"), F.max("partition")).first()[0] >= 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_schema_id_census(spark, request, which):
    tables = request.getfixturevalue(which)
    reg = registry(tables)
    subjects = {sid: (sub, ver) for sub, ver, sid in duck(tables).execute(
        "SELECT DISTINCT subject, version, schema_id FROM schema_versions").fetchall()}
    stats = {}
    for value, ts in duck(tables).execute("SELECT value, timestamp FROM trade_messages").fetchall():
        value = bytes(value) if value is not None else None
        sid = int.from_bytes(value[1:5], "big") if value is not None and len(value) >= 5 else None
        ok = 0
        if sid is not None and value[0] == 0 and sid in reg:
            try:
                read_record(value, 5, reg[sid][1])
                ok = 1
            except Short:
                ok = 0
        n, d, lo, hi = stats.get(sid, (0, 0, ts, ts))
        stats[sid] = (n + 1, d + ok, min(lo, ts), max(hi, ts))
    expected = [(sid,) + subjects.get(sid, (None, None)) + v for sid, v in stats.items()]
    got = [tuple(r) for r in tj.schema_id_census(spark, tables).collect()]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_ingest_split_quarantines_every_rejected_frame(spark, request, which):
    from tickbar.operators.ingest import ingest_outcomes
    from tickbar.session import table_path
    from tickbar.sources.frames import read_frames

    tables = request.getfixturevalue(which)
    sid, v1 = tj.subject_schema(spark, tables, 1)
    out = ingest_outcomes(read_frames(spark, table_path(tables, "trade_frames")), sid, v1, 6)
    rejected = out.where("outcome = 'rejected'").select("received_at", "frame", "reject_reason")
    compare_with_sql(rejected, ij.SPLIT_REJECTS_SQL, tables)
    accepted = out.where("outcome = 'accepted'")
    assert accepted.where("key IS NULL OR value IS NULL OR partition IS NULL").count() == 0
