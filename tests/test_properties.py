"""Property checks on small generated inputs: results must not depend on partitioning,
order or batching, and a mirror must converge in one run."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seriesmill.operators import observations, sync

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

series_ids = st.sampled_from(["A", "A ", " A", "B", "C  "])
years = st.one_of(st.none(), st.integers(1995, 2001))
values = st.one_of(st.none(), st.integers(-3, 3).map(float))
obs_rows = st.lists(st.tuples(series_ids, years, st.sampled_from(["Q01", "Q02 ", "M13"]), values), max_size=40)

OBS = "series_id string, year int, period string, value double, footnote_codes string"


LINE = "file_key string, line_no bigint, series_id string, year int, period string, value double, footnote_codes string, loaded_at timestamp"
versions = st.lists(
    st.tuples(st.sampled_from(["d/f", "d/g"]), st.integers(1, 4), st.integers(0, 5), values), max_size=30
)


@SETTINGS
@given(versions, st.randoms())
def test_latest_per_line_is_order_free(spark, rows, rnd):
    def as_rows(items):
        # Equal (file, line, load time) always carries the same row.
        return [
            (f, n, "S", 2000, "Q01", float(hash((f, n, h)) % 7), None, dt.datetime(2026, 1, 1, h))
            for f, n, h, _ in items
        ]

    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = sorted(map(tuple, observations.latest_per_line(spark.createDataFrame(as_rows(rows), LINE)).collect()))
    b = sorted(map(tuple, observations.latest_per_line(spark.createDataFrame(as_rows(shuffled + rows[:3]), LINE)).collect()))
    assert a == b
    latest = {}
    for f, n, h, _ in rows:
        latest[(f, n)] = max(latest.get((f, n), -1), h)
    assert {(r[0], r[1]): r[7].hour for r in a} == latest


STAGED = "fetch_id bigint, page_id bigint, dataset string, key string, content binary, error string, fetched_at timestamp"
LISTING = "key string, etag string, size bigint, last_modified timestamp, storage_class string"
names = st.sampled_from(["a", "b", "c", "_m", ".h"])
contents = st.sampled_from([b"", b"x", b"y"])


@SETTINGS
@given(
    st.dictionaries(st.tuples(st.sampled_from(["p", "q"]), names), st.one_of(st.none(), contents), max_size=8),
    st.dictionaries(st.tuples(st.sampled_from(["p", "q", "p2"]), names), contents, max_size=8),
)
def test_mirror_converges_in_one_run(spark, staged_map, bucket_map):
    t = dt.datetime(2026, 1, 1)
    staged = spark.createDataFrame(
        [
            (i, 1, d, f"{d}/{n}", None if c is None else bytearray(c), "HTTP 503" if c is None else None, t)
            for i, ((d, n), c) in enumerate(sorted(staged_map.items()))
        ]
        or [(0, 1, "p", "p/zz", None, "HTTP 404", t)],
        STAGED,
    )
    listing = spark.createDataFrame(
        [(f"{d}/{n}", '"' + hashlib.md5(c).hexdigest().upper() + '"', len(c), t, "STANDARD") for (d, n), c in bucket_map.items()]
        or [("p2/zz", '"00"', 0, t, "STANDARD")],
        LISTING,
    )
    changes = sync.sync_changes(staged, listing)
    rows = changes.collect()
    ups = {r.key for r in rows if r.status in ("NEW", "MODIFIED")}
    dels = {r.key for r in rows if r.status == "DELETED"}
    assert not ups & dels
    assert all(not k.startswith("p2/") for k in ups | dels)
    after = sync.apply_to_listing(listing, sync.planned_outcomes(changes)).selectExpr("key", "hash AS etag")
    again = sync.sync_changes(staged, after).collect()
    assert all(r.status == "UNCHANGED" for r in again)


def _lenient(value, bits):
    """Plain-Python rendering of the lenient whole-number rule."""
    import decimal
    import math

    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        whole = int(value)
    elif isinstance(value, str):
        try:
            number = decimal.Decimal(value.strip(" "))
        except decimal.InvalidOperation:
            return None
        if not number.is_finite():
            return None
        whole = int(number)
    else:
        return None
    limit = 2 ** (bits - 1)
    return whole if -limit <= whole < limit else None


field_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**40), 2**40),
    st.floats(-1e12, 1e12, allow_nan=False, allow_infinity=False),
    st.sampled_from(["2013", " 2014 ", "2015.0", "2016.9", "-7", "n/a", "1,234", "", "12abc", "+5"]),
    st.integers(1900, 2100).map(str),
    st.just({"nested": 1}),
)
records = st.lists(
    st.fixed_dictionaries({}, optional={"Year": field_values, "Population": field_values}), max_size=6
)


@SETTINGS
@given(st.lists(records, min_size=1, max_size=4))
def test_population_numbers_match_python(spark, docs):
    import json

    from seriesmill.operators import population

    rows = [(i, json.dumps({"data": d})) for i, d in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id bigint, body string")
    got = sorted(tuple(r) for r in population.population_by_year(frame).collect())
    want = sorted(
        (i, pos, _lenient(rec.get("Year"), 32), _lenient(rec.get("Population"), 64))
        for i, d in enumerate(docs)
        for pos, rec in enumerate(d)
    )
    assert got == want
