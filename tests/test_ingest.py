"""Frame contract jobs compared with their reference SQL, plus hand-made edge cases."""

import json

import pytest

from tickbar.functions.frames import with_contract
from tickbar.plans import ingest as ij

from tb_helpers import compare_with_sql, duck

CASES = [
    ("read_frames", ij.read_frames, ij.READ_FRAMES_SQL),
    ("parse_frames", ij.parse_frames, ij.PARSE_FRAMES_SQL),
    ("conform_trades", ij.conform_trades, ij.CONFORM_TRADES_SQL),
    ("split_rejects", ij.split_rejects, ij.SPLIT_REJECTS_SQL),
    ("cast_amounts", ij.cast_amounts, ij.CAST_AMOUNTS_SQL),
    ("message_key", ij.message_key, ij.MESSAGE_KEY_SQL),
    ("frame_reject_summary", ij.frame_reject_summary, ij.FRAME_REJECT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_frame_job_matches_reference_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    compare_with_sql(job(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_unwrap_envelope_matches_as_json_values(spark, request, which):
    tables = request.getfixturevalue(which)
    got = sorted(((r.value, r.has_envelope, r.trade) for r in ij.unwrap_envelope(spark, tables).collect()),
                 key=lambda x: (x[0], x[1]))
    ref = sorted(duck(tables).execute(ij.UNWRAP_ENVELOPE_SQL).fetchall(), key=lambda x: (x[0], x[1]))
    assert len(got) == len(ref)
    for (v1, h1, t1), (v2, h2, t2) in zip(got, ref):
        assert (v1, h1) == (v2, h2)
        assert json.loads(t1) == json.loads(t2), v1


# A trade made up for the test; the frames below vary it, some deliberately broken.
B = {"e": "trade", "E": 1704067200001, "s": "AAA", "p": "100.50", "q": "2", "T": 1704067200000}


def _frame(**changes):
    d = dict(B)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


EDGE = [
    (json.dumps(B), None, ("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    (json.dumps({"stream": "aaa@trade", "data": B}), None, ("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    (_frame(t=9), None, ("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    (_frame(e="other"), None, ("other", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    ('{"e":"trade","E":1704067200001,"s":"AAA","p":100.5,"q":"2","T":1704067200000}', None,
     ("trade", 1704067200001, "AAA", "100.5", "2", 1704067200000)),
    ('{"e":"trade","E":1704067200001,"s":"AAA","p":50797.0,"q":100.50,"T":1704067200000}', None,
     ("trade", 1704067200001, "AAA", "50797.0", "100.50", 1704067200000)),
    ('{"stream":"x","p":7,"data":{"e":"trade","E":1704067200001,"s":"AAA","p":5.0,"q":"1","T":1704067200000}}', None,
     ("trade", 1704067200001, "AAA", "5.0", "1", 1704067200000)),
    ('{"stream":"x","p":7,"data":{"p":100.50,"e":"trade","E":1704067200001,"s":"AAA","q":1e2,"T":1704067200000}}', None,
     ("trade", 1704067200001, "AAA", "100.50", "1e2", 1704067200000)),
    (json.dumps(B) + "]", "not_object", None),
    (json.dumps(B) + "]x", "not_object", None),
    (json.dumps(B) + "], [2", "not_object", None),
    (json.dumps(B) + "}", "not_object", None),
    (json.dumps(B)[:-1] + ',"p":01}', "not_object", None),
    (json.dumps(B)[:-1] + ',"p":7.50}', None, ("trade", 1704067200001, "AAA", "7.50", "2", 1704067200000)),
    (_frame(T="1704067200000\n"), "bad_time", None),
    (_frame(p=None), None, ("trade", 1704067200001, "AAA", "", "2", 1704067200000)),
    (_frame(T="1704067200000"), None, ("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    ('{"e":"trade","E":1704067200001,"s":"AAA","p":"100.50","q":"2","T":1704067200000.9}', None,
     ("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    (_frame(T="+12"), None, ("trade", 1704067200001, "AAA", "100.50", "2", 12)),
    (_frame(T="12.9"), "bad_time", None),
    (_frame(T=None), "bad_time", None),
    (_frame(T=" 12"), "bad_time", None),
    (_frame(T=True), "bad_time", None),
    (_frame(E="1717375478.591"), "bad_time", None),
    (_frame(s=None), "null_symbol", None),
    (_frame(s=5), "null_symbol", None),
    (_frame(q=KeyError), "missing_field", None),
    (_frame(e=KeyError), "missing_field", None),
    ('{"E":1,"s":"AAA","p":"1","q":"2","T":1,"x":"trade"}', "missing_field", None),
    (json.dumps({"stream": "x", "data": None}), "bad_payload", None),
    (json.dumps({"data": [1, 2], **B}), "bad_payload", None),
    ("[1]", "not_object", None),
    ("{bad", "not_object", None),
    ("", "not_object", None),
    ("null", "not_object", None),
    ('"trade"', "not_object", None),
    (json.dumps(B) + " x", "not_object", None),
    (json.dumps(B) + "}", "not_object", None),
    (json.dumps(B) + "," + json.dumps(B), "not_object", None),
    (json.dumps(B) + json.dumps(B), "not_object", None),
    (" " + json.dumps(B) + "\n", None, ("trade", 1704067200001, "AAA", "100.50", "2", 1704067200000)),
    (json.dumps(B)[:-3], "not_object", None),
]


def test_frame_contract_edge_cases(spark):
    rows = [(None, "test", v) for v, _, _ in EDGE]
    df = spark.createDataFrame(rows, "received_at timestamp, connection string, value string")
    out = with_contract(df).collect()
    for (value, reason, trade), r in zip(EDGE, out):
        assert r.value == value
        assert r.reject_reason == reason, value
        if trade is not None:
            assert (r.event_type, r.event_ms, r.symbol, r.price_raw, r.quantity_raw, r.trade_ms) == trade, value
