"""Column helpers on small hand-built values."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest
from seriesmill.operators.population import population_by_year
from seriesmill.sources.object_store import _open
from seriesmill.functions.json_text import is_json_object, parses_as_json
from seriesmill.functions.numbers import lenient_bigint, lenient_int
from seriesmill.functions.text import strip_blanks
from seriesmill.functions.urls import authority, last_nonempty_segment, last_path_segment


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_json_validity(spark):
    texts = ['{"a":1}', '{"a":1} x', '{"a":1}\n', '[1,2]', '"s"', '{"a":', "", "not json", "{}", '{"a":1,"a":2}', None]
    assert _one(spark, texts, is_json_object) == [True, False, True, False, False, False, False, False, True, True, False]
    assert _one(spark, texts, parses_as_json) == [True, False, True, True, True, False, False, False, True, True, False]


def test_text_that_closes_an_array_is_not_json(spark):
    # Made-up bodies that end an array around them.
    texts = ['{"a":1}]', '{"a":1}] junk', '{"a":1}] [{"b":2}', '{"a":1},0] junk', '{"a":1},', '{"a":"]"}', ' {"a":[1,{"b":2}]} ']
    assert _one(spark, texts, is_json_object) == [False] * 5 + [True] * 2


def test_lenient_numbers(spark):
    texts = ["2013", " 2013 ", "2013.0", "300.9", "-5.7", "n/a", "1,234", "1e3", None, "99999999999", "true"]
    assert _one(spark, texts, lenient_int) == [2013, 2013, 2013, 300, -5, None, None, 1000, None, None, None]
    assert _one(spark, texts, lenient_bigint)[9] == 99999999999


def test_blank_trimming_keeps_tabs(spark):
    assert _one(spark, ["  A  ", "\tA ", "A"], strip_blanks) == ["A", "\tA", "A"]


def test_url_parts(spark):
    urls = [
        "https://data.example.org/pub/ts/a.txt?v=1#x",
        "https://data.example.org:443/f;p=1",
        "mailto:x@example.org",
        "https://data.example.org/pub/ts/",
        "//h/a%20b.txt",
    ]
    assert _one(spark, urls, authority) == ["data.example.org", "data.example.org:443", "", "data.example.org", "h"]
    assert _one(spark, urls, last_path_segment) == ["a.txt", "f", "x@example.org", "", "a%20b.txt"]
    assert _one(spark, ["https://s.example.org/pub/series/qx/"], last_nonempty_segment) == ["qx"]


def test_json_is_read_strictly_and_per_element(spark):
    # Made-up texts that a lenient reader would accept.
    texts = ['{"a":1}{"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":{"b":[1,"x"]}}']
    assert _one(spark, texts, is_json_object) == [False, False, False, True]
    docs = spark.createDataFrame([(1, '{"data":[{"Year":"2012.99999999999","Population":"7"},5,null]}')], "doc_id long, body string")
    rows = [(r.pos, r.year, r.population) for r in population_by_year(docs).orderBy("pos").collect()]
    assert rows == [(0, 2012, 7), (1, None, None), (2, None, None)]


def test_store_addresses():
    with pytest.raises(ValueError, match="cannot open nosuch://"):
        _open("nosuch://bucket/key")
    assert _open("/data/x/")[1] == "/data/x"
