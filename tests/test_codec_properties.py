"""Property tests of the Avro codec: SQL encoder and batch decoder agree, and both
agree with a plain per-row reader, on generated records (including extreme longs,
empty and non-ASCII text, NULL union members and truncated bodies)."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickbar.functions.avro import decode_bodies, encode_record, frame_header, parse_record_schema

from avro_reference import Short, read_record

# A made-up record schema exercising every field kind the topic uses.
SCHEMA = json.dumps({"type": "record", "name": "R", "fields": [
    {"name": "s", "type": "string"}, {"name": "n", "type": "long"},
    {"name": "v", "type": ["null", "string"], "default": None}]})
FIELDS = parse_record_schema(SCHEMA)

records = st.lists(
    st.tuples(
        st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40),
        st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
        st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=10)),
        st.integers(min_value=0, max_value=6),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(records)
def test_encode_then_decode_round_trips(spark, rows):
    df = spark.createDataFrame([(i, s, n, v, cut) for i, (s, n, v, cut) in enumerate(rows)],
                               "id int, s string, n bigint, v string, cut int")
    body = encode_record({"s": F.col("s"), "n": F.col("n"), "v": F.col("v")}, FIELDS)
    framed = df.select("id", "cut", F.concat(frame_header(7), body).alias("value"))
    # Some bodies lose their last bytes: those must decode to NULL fields, never fail.
    cut_value = F.when(F.col("cut") == 0, F.expr("substring(value, 1, octet_length(value) - 1)")).otherwise(F.col("value"))
    framed = framed.select("id", cut_value.alias("value"))
    out = decode_bodies(framed, "value", {7: SCHEMA}, ["s", "n", "v"], keep=["id", "value"]).collect()
    assert len(out) == len(rows)
    for r in out:
        raw = bytes(r.value)
        try:
            expected = read_record(raw, 5, SCHEMA)
        except Short:
            expected = None
        if expected is None:
            assert not r.decoded and (r.s, r.n, r.v) == (None, None, None)
        else:
            assert r.decoded and (r.s, r.n, r.v) == (expected["s"], expected["n"], expected["v"])
            s, n, v, cut = rows[r.id]
            if cut != 0:
                assert (r.s, r.n, r.v) == (s, n, v)
