"""Reply parsing: table cases, a direct reading of all logged replies, custom fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagewise.functions.replies import parse_json_object, parse_reply, parse_reply_lenient
from pagewise.plans.pages import CUSTOM_FIELDS
from pagewise.plans import pages
from tests import brute
from tests.conftest import data_dir
from tests.reply_reading import lenient_text, parse

# Made-up model replies covering the reading rules, with (fields, corrupt).
CASES = [
    ('{"firstname":"X","lastname":"Y"}', ("X", "Y"), False),
    ("{'firstname':'X','lastname':'Y'}", ("X", "Y"), False),
    ('{"firstname":"X","lastname":"Y"} and some prose', ("X", "Y"), False),
    ('{"firstname":"X"}', ("X", None), False),
    ('{"firstname":1,"lastname":null}', ("1", None), False),
    ('{"firstname":["X"],"lastname":{"a":true}}', ('["X"]', '{"a":true}'), False),
    ("{}", (None, None), False),
    ('{"FirstName":"X"}', (None, None), False),
    ('Here it is: {"firstname":"X"}', (None, None), True),
    ('```json\n{"firstname":"X"}\n```', (None, None), True),
    ('[{"firstname":"X"}]', (None, None), True),
    ("{'firstname':'O'Neil'}", (None, None), True),
    ("None", (None, None), True),
    ('{"firstname": "Cut', (None, None), True),
    ('  \n {"firstname":"A\\u00e9\\n"}', ("Aé\n", None), False),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
]


def test_cases(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _, _) in enumerate(CASES)], "i int, reply string")
    got = {r.i: r for r in df.select("i", parse_reply(F.col("reply")).alias("p")).collect()}
    for i, (reply, fields, corrupt) in enumerate(CASES):
        e = got[i].p.extract
        assert (None if e is None else (e.firstname, e.lastname)) == fields, reply
        assert got[i].p.corrupt == corrupt, reply
        assert parse(reply) == (fields, corrupt), reply


def test_lenient_reads_wrapped_objects(spark):
    replies = ['Sure: {"firstname":"A","lastname":"B"} done', '```json\n{"firstname":"A"}\n```', '[{"firstname":"A"}]', "no braces"]
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    got = [r.p for r in df.select(parse_reply_lenient(F.col("reply")).alias("p")).collect()]
    assert [(p.extract.firstname, p.corrupt) for p in got[:3]] == [("A", False)] * 3
    assert got[3].corrupt


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_logged_replies(spark, scale):
    root = data_dir(scale)
    raw = {r["call_id"]: r["reply"] for r in brute.load(root, "model_replies")}
    for lenient, job in ((False, pages.parse_model_replies), (True, pages.lenient_parse_replies)):
        for r in job(spark, root).collect():
            text = lenient_text(raw[r.call_id]) if lenient else raw[r.call_id]
            got = (None if r.extract is None else (r.extract.firstname, r.extract.lastname), r.corrupt)
            assert got == parse(text), (r.call_id, text)


def test_custom_fields(spark):
    replies = [
        '{"firstname":"A","confidence":0.5,"notes":{"k":[1,2]}}',
        '{"firstname":"A","confidence":"0.5","lastname":"B"}',
        '{"confidence":"NaN"}',
        '{"confidence":3}',
        "text first {}",
        "  ",
    ]
    df = spark.createDataFrame([(r,) for r in replies], "reply string")
    got = [r.p for r in df.select(parse_json_object(F.col("reply"), CUSTOM_FIELDS).alias("p")).collect()]
    assert (got[0].fields.confidence, got[0].fields.notes, got[0].corrupt) == (0.5, '{"k":[1,2]}', False)
    assert (got[1].fields.firstname, got[1].fields.lastname, got[1].fields.confidence, got[1].corrupt) == ("A", "B", None, True)
    assert (got[2].fields.confidence, got[2].corrupt) == (None, True)
    assert (got[3].fields.confidence, got[3].corrupt) == (3.0, False)
    assert got[4].corrupt and got[4].fields.firstname is None
    assert got[5].fields is None and not got[5].corrupt
