"""Column functions: bands, score, id rules, integer text and JSON decoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from recruitflow.functions.bands import experience_band, score_band
from recruitflow.functions.ids import is_uuid_text, normalize_uuid, uuid_match_key
from recruitflow.functions.json import decode_object, is_json_object
from recruitflow.functions.scoring import application_score
from recruitflow.functions.text import integer_text
from recruitflow.schemas import APPLICATION_MESSAGE_VALUE


def _column(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_score_band_truncates_toward_zero(spark):
    scores = [11, 20, 21, 29, 30, 39, 40, 95, 100, None, -2147483648, 2147483647]
    assert _column(spark, scores, "int", score_band) == [
        20, 20, 30, 30, 30, 30, 40, 90, 100, None, -2147483640, 2147483640]


def test_experience_band_truncates_toward_zero(spark):
    years = [-2, -1, 0, 1, 2, 9, 10, 11, None]
    assert _column(spark, years, "int", experience_band) == [-2, 0, 0, 0, 2, 8, 10, 10, None]


def test_score_rule(spark):
    rows = [(24, 5, 0), (25, 5, 0), (35, 5, 0), (36, 5, 0), (40, 0, -5), (30, 10, 5),
            (30, 12, 0), (None, 5, 0), (30, None, 0), (30, 5, None), (30, -3, 0),
            (30, 2000000000, 0)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i int, age int, exp int, noise int")
    got = [r[0] for r in df.orderBy("i").select(
        application_score(F.col("age"), F.col("exp"), F.col("noise"))).collect()]
    assert got == [40, 50, 50, 40, 30, 95, 100, None, None, 50, 30, 100]


def test_uuid_rules(spark):
    # Made-up ids: well-formed in both cases and spellings, then malformed ones.
    ids = ["0e4b5bbc-40ad-419a-9bad-c000a6c5b0c2", "0E4B5BBC-40AD-419A-9BAD-C000A6C5B0C2",
           "0e4b5bbc40ad419a9badc000a6c5b0c2", "0e4b5bbc-40ad419a-9bad-c000a6c5b0c2",
           "not-a-uuid-d5bb2e97", "0e4b5bbc-40ad-419a-9bad-c000a6c5b0c", None]
    assert _column(spark, ids, "string", is_uuid_text) == [
        True, True, True, False, False, False, None]
    assert _column(spark, ids[:3], "string", normalize_uuid) == [
        "0e4b5bbc-40ad-419a-9bad-c000a6c5b0c2"] * 3
    assert len(set(_column(spark, ids[:3], "string", uuid_match_key))) == 1


def test_integer_text(spark):
    texts = ["39", "-4", "+7", "39.5", "abc", "", "99999999999", None]
    assert _column(spark, texts, "string", integer_text) == [
        39, -4, 7, None, None, None, None, None]


def test_decode_keeps_partial_objects_and_nulls_the_rest(spark):
    # Made-up message texts, several deliberately corrupted or not objects.
    values = [
        '{"id": "a", "score": "70", "age": 30, "submitted_at": "2024-04-06T17:37:53.774Z"}',
        '{"id": "b", "score": 70, "submitted_at": "not a time"}',
        '{oops', '[]', 'null', '', None, '{"id": "c", "score": 7',
        '{"score": "70"}', '{}', '"text"',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = decode_object(df, "value", APPLICATION_MESSAGE_VALUE, ["i"], flag="ok")
    got = {r["i"]: r for r in out.collect()}
    assert got[0]["ok"] and got[0]["id"] == "a" and got[0]["score"] is None
    assert got[0]["age"] == 30 and str(got[0]["submitted_at"]) == "2024-04-06 17:37:53.774000"
    assert got[1]["ok"] and got[1]["score"] == 70 and got[1]["submitted_at"] is None
    for i in (2, 3, 4, 5, 6, 7, 10):
        assert not got[i]["ok"], values[i]
        assert all(got[i][f.name] is None for f in APPLICATION_MESSAGE_VALUE.fields)
    assert got[8]["ok"] and got[8]["score"] is None
    assert got[9]["ok"]


def test_text_fields_and_objects_are_strict(spark):
    # Made-up messages: mistyped text fields, text that looks like a number, and odd objects.
    ids = {'{"id": 5}': None, '{"id": true}': None, '{"id": {"x": 1}}': None, '{"id": "5"}': "5",
           '{"id": "true"}': "true", '{"id": "[a]"}': "[a]", '{"id": "a", "id": "b"}': "b",
           ' {"id": "a"} ': "a", '{"id": "1", "id": "23"}': "23", '{"id": "a", "b": ["]}", 1]}': "a"}
    others = ['{"id": "a"}]}junk', '{"id": "a"}],"b":[1', '{"id": "a"}],[', '{"id": "a"}],[]]}', '{"id": "a"}]]}',
              '{"id": "a"}],[{"_seal":"1"}]]}', ']', '[{"id": "a"}]',
              '{"id": "a"} junk', '{"id": "a"} {"id": "b"}', '{"id": "a"}, {"id": "b"}', "{'id': 'a'}", "5"]
    df = spark.createDataFrame([(v,) for v in [*ids, *others]], "value string")
    out = decode_object(df, "value", APPLICATION_MESSAGE_VALUE, ["value"], flag="ok").collect()
    assert {r.value: r.id for r in out} == ids | dict.fromkeys(others)
    assert {r.value for r in out if not r.ok} == set(others)
    assert {r.value for r in df.where(~is_json_object(F.col("value"))).collect()} == set(others)


def test_seed_positions(spark):
    from recruitflow.sources.tables import seed_positions
    rows = seed_positions(spark).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 10))
    assert rows[0].name == "Data Analyst" and rows[-1].name == "UI/UX Designer"


def test_normalize_timestamps(spark):
    from recruitflow.operators.messages import normalize_timestamps
    # Made-up times: one valid, one impossible.
    df = spark.createDataFrame([("2024-04-06T17:37:53.774Z", "2019-13-45T25:61:00.000Z", "12:30")],
                               "submitted_at string, registered_at string, seen_at string")
    row = normalize_timestamps(df, df.columns).first()
    assert str(row.submitted_at) == "2024-04-06 17:37:53.774000" and row.registered_at is row.seen_at is None


def test_only_full_times_and_ids_are_read(spark):
    # Made-up values that are nearly times or ids.
    times = {"2024-03-01T10:20:30": True, "2024-03-01 10:20:30.5+02:00": True, "2024-03-01T10:20:30Z": True,
             "2010": False, "12:30": False, "1718000000": False, "2024-03-01": False,
             "2024-03-01T10:20:30\n": False, "2024-02-31T10:20:30": False}
    from recruitflow.functions.ids import is_uuid_text
    from recruitflow.functions.text import parse_utc_timestamp
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    found = rows.select("t", parse_utc_timestamp(F.col("t")).isNotNull().alias("read")).collect()
    assert {r.t: r.read for r in found} == times
    ids = spark.createDataFrame([("a" * 32,), ("a" * 32 + "\n",)], "t string")
    assert [r[0] for r in ids.select(is_uuid_text(F.col("t"))).collect()] == [True, False]
