"""Payload encoding and lenient decoding, on made-up messages including malformed ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from gearsight.functions import encode_payload, status_from_file_name
from gearsight.operators.refine import decode_messages, incomplete_messages, parse_messages

# Invented payloads for the test, covering the malformed shapes producers send.
MESSAGES = [
    ('{"AN3":1.5,"AN4":"0.5","an6":2.0,"ID":12,"TIMESTAMP":"2020-02-15T00:20:04.492Z"}',),
    ('{"AN3":1,"ID":13,"TIMESTAMP":"2021-04-07T17:47:54.321+02:00"}',),
    ('{"AN3":1.5,"ID":14,"TIMESTAMP":"2021-04-07T17:47:54.123456Z","comment":"free, \\"quoted\\" text"}',),
    ('{"AN3":1.5,"ID":',),
    ("value",),
    (None,),
    ("{}",),
    ("[1,2]",),
    ('{"ID":9007199254740993}',),
]


def _rows(spark):
    return spark.createDataFrame(MESSAGES, "value string")


def test_decode_keeps_partial_fields(spark):
    out = {r["value"]: r for r in decode_messages(_rows(spark)).collect()}
    first = out[MESSAGES[0][0]]
    assert first["parsed"] and first["AN3"] == 1.5 and first["AN4"] is None and first["AN6"] is None
    assert first["ID"] == 12
    second = out[MESSAGES[1][0]]
    assert second["AN3"] == 1.0
    assert second["TIMESTAMP"].replace(tzinfo=None) == datetime(2021, 4, 7, 15, 47, 54, 321000)
    assert out[MESSAGES[2][0]]["TIMESTAMP"].microsecond == 123456


def test_decode_flags_non_objects(spark):
    out = {r["value"]: r for r in decode_messages(_rows(spark)).collect()}
    assert not out['{"AN3":1.5,"ID":']["parsed"]
    assert not out["value"]["parsed"]
    assert not out[None]["parsed"]
    assert not out["[1,2]"]["parsed"]
    assert out["{}"]["parsed"] and out["{}"]["ID"] is None
    for text in ['{"AN3":1.5,"ID":', "value", None, "[1,2]"]:
        r = out[text]
        assert all(r[c] is None for c in ["ID", "AN3", "AN10", "TIMESTAMP"])


def test_decode_rejects_mistyped_fields_and_text_around_the_object(spark):
    # Invented payloads: wrong types in single fields, then texts that are no JSON object.
    fields = ['{"AN3":"NaN","AN4":2}', '{"TIMESTAMP":1600000000,"AN4":2}', '{"ID":"7","AN4":2}', '{"AN3":[1],"AN4":2}']
    texts = ["{'AN3':1}", '{"AN3":1} x', '{"AN3":1},{"AN3":2}', "null", ""]
    rows = spark.createDataFrame([(x,) for x in fields + texts], "value string")
    out = {r["value"]: r for r in decode_messages(rows).collect()}
    assert len(out) == len(fields + texts)
    for text in fields:
        r = out[text]
        assert r["parsed"] and r["AN4"] == 2.0 and r["AN3"] is None and r["ID"] is None and r["TIMESTAMP"] is None
    assert not any(out[text]["parsed"] or out[text]["AN3"] for text in texts)


def test_incomplete_messages_name_their_fault(spark):
    # Invented payloads: complete, two fields missing, truncated, none.
    whole = "{" + ",".join(f'"AN{i}":1' for i in range(3, 11)) + ',"ID":1,"TIMESTAMP":"2020-02-15T00:20:04Z"}'
    texts = [whole, whole.replace('"AN4":1,', "").replace('"ID":1', '"ID":"x"'), whole[:-4], None]
    out = incomplete_messages(spark.createDataFrame([(x,) for x in texts], "value string")).collect()
    found = {r["value"]: (r["reason"], r["bad_fields"]) for r in out}
    faults = [(None, None), ("bad_fields", "AN4,ID"), ("not_an_object", None), ("no_value", None)]
    assert found == dict(zip(texts, faults))


def test_ids_stay_exact_above_two_to_the_53(spark):
    ids = [r["ID"] for r in parse_messages(_rows(spark)).collect() if r["ID"] and r["ID"] > 2**53]
    assert ids == [9007199254740993]


def test_encode_then_decode_is_identity(spark):
    moment = datetime(2021, 3, 4, 5, 6, 7, 891011)
    rows = spark.createDataFrame(
        [(1, 0.25, None, moment), (2**40 + 3, -1.0 / 1024, 3.5, None)],
        "ID long, AN3 double, AN4 double, TIMESTAMP timestamp",
    )
    for c in ["AN5", "AN6", "AN7", "AN8", "AN9", "AN10"]:
        rows = rows.withColumn(c, F.lit(0.5))
    encoded = rows.select("ID", encode_payload().alias("value"))
    assert all('"AN4"' not in r["value"] for r in encoded.filter("ID = 1").collect())
    decoded = parse_messages(encoded)
    back = sorted(decoded.collect(), key=lambda r: r["ID"])
    orig = sorted(rows.collect(), key=lambda r: r["ID"])
    for a, b in zip(back, orig):
        assert a["ID"] == b["ID"] and a["AN3"] == b["AN3"] and a["AN4"] == b["AN4"]
        assert a["TIMESTAMP"] == b["TIMESTAMP"]


def test_status_from_file_name(spark):
    names = spark.createDataFrame([("D1.csv.gz",), ("d12.csv.gz",), ("H3.csv.gz",), ("",)], "file_name string")
    got = {r[0]: r[1] for r in names.select("file_name", status_from_file_name("file_name")).collect()}
    assert got == {"D1.csv.gz": "damaged", "d12.csv.gz": "healthy", "H3.csv.gz": "healthy", "": "healthy"}


def test_utc_instant_ignores_session_zone(spark):
    from gearsight.functions.time import utc_instant

    micros = spark.range(1).select(F.unix_micros(utc_instant("2020-01-01 00:00:00"))).first()[0]
    assert micros == int(datetime(2020, 1, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000


def test_text_after_the_object_is_never_parsed(spark):
    # Made-up payloads that close the surrounding array themselves.
    texts = ['{"ID":5}]', '{"ID":5}] x', '{"ID":5},{"_end":1}] x', '{"ID":5} {"ID":6}', '{"ID":5},{"ID":6}', '{"ID":5} ']
    rows = {r["value"]: r["parsed"] for r in decode_messages(spark.createDataFrame([(t,) for t in texts], "value string")).collect()}
    assert rows == {t: t == '{"ID":5} ' for t in texts}
