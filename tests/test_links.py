"""Link extraction, filtering and the download plan, against hand-built pages and a
plain-Python rendering of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from urllib.parse import urljoin, urlparse

from seriesmill.functions.html import anchor_hrefs
from seriesmill.operators import links
from seriesmill.plans import links as plans
from seriesmill.operators.links import rename_downloads
from seriesmill.sources.http import download_objects, fetch_objects, read_from
from seriesmill.sources.object_store import list_objects
from tests.conftest import data_root

# A made-up directory listing page covering the link cases.
PAGE = (
    "<html><body><A HREF=\"/pub/ts/b.txt\">b</A> <a href='a.txt'>a</a> <a href=c.txt>c</a>"
    "<a href=\"g.txt?v=1&amp;w=2\">g</a><a name=x>x</a><a href=\"\">e</a><a href>bare</a>"
    "<!-- <a href=\"draft.tsv\">draft</a> --><script>var s='<a href=\"js.tsv\">';</script>"
    "<style>a{}</style><a class=k href='h.txt;v=1' href='second'>h</a><a href=\"#top\">t</a>"
    "<a href=\"..\">up</a><a href=\"sub/?x=1\">q</a><a href=\"//data.example.org/c.txt\">sr</a>"
    "<a href=\"http://data.example.org/d.txt\">d</a><a href=\"https://DATA.example.org/e\">E</a>"
    "<a href=\"https://data.example.org:443/f\">p</a><a href=\"mailto:x@example.org\">m</a>"
    "<a href=\"?C=N\">s</a><a href=\"sub/\">d</a><a href=\"a%20b.txt\">sp</a><a href=\"/else/a.txt\">o</a>"
    "</body></html>"
)


def test_anchor_hrefs_reads_like_a_parser():
    hrefs = anchor_hrefs(PAGE)
    assert hrefs[:7] == ["/pub/ts/b.txt", "a.txt", "c.txt", "g.txt?v=1&w=2", None, "", ""]
    assert "draft.tsv" not in hrefs and "js.tsv" not in hrefs
    assert "h.txt;v=1" in hrefs and "second" not in hrefs


def _python_rules(page_url, hrefs):
    kept = []
    for pos, href in enumerate(hrefs):
        if href and not href.startswith("?") and not href.endswith("/"):
            url = urljoin(page_url, href)
            if urlparse(url).netloc == urlparse(page_url).netloc:
                kept.append((pos, href, url))
    return kept


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")


def test_filter_and_plan(spark):
    t = dt.datetime(2026, 1, 1)
    page_url = "https://data.example.org/pub/ts/"
    pages = _pages(spark, [(1, page_url, t, PAGE), (2, page_url, t - dt.timedelta(days=1), "<a href='old.txt'>")])
    kept = sorted((r.pos, r.href, r.url) for r in links.filter_file_links(pages).where("page_id = 1").collect())
    assert kept == _python_rules(page_url, anchor_hrefs(PAGE))
    plan = {r.key: r.url for r in links.plan_downloads(pages).collect()}
    assert plan["ts/a.txt"] == "https://data.example.org/pub/ts/a.txt"
    assert plan["ts/g.txt"].endswith("g.txt?v=1&w=2")
    assert plan["ts/h.txt"].endswith("h.txt;v=1")
    assert "ts/a%20b.txt" in plan and "ts/old.txt" not in plan
    assert all(not k.endswith("/") for k in plan)
    collide = {r.key: list(r.urls) for r in links.colliding_download_names(pages).collect()}
    assert collide["ts/a.txt"] == sorted(["https://data.example.org/pub/ts/a.txt", "https://data.example.org/else/a.txt"])
    changes = {(r.url, r.change) for r in links.listing_changes(pages).collect()}
    assert ("https://data.example.org/pub/ts/old.txt", "removed") in changes
    assert ("https://data.example.org/pub/ts/a.txt", "added") in changes


def test_listing_tables_follow_python_rules(spark):
    root = os.path.join(data_root(), "sf0.01")
    pages = spark.read.parquet(f"{root}/listing_pages.parquet").collect()
    expected_links = {(p.page_id, i, h) for p in pages for i, h in enumerate(anchor_hrefs(p.html))}
    got_links = {tuple(r) for r in plans.extract_listing_links(spark, root).collect()}
    assert got_links == expected_links
    expected_kept = {(p.page_id, pos, href, url) for p in pages for pos, href, url in _python_rules(p.url, anchor_hrefs(p.html))}
    got_kept = {tuple(r) for r in plans.filter_file_links(spark, root).collect()}
    assert got_kept == expected_kept
    summary = {r.page_id: r for r in plans.listing_link_summary(spark, root).collect()}
    assert set(summary) == {p.page_id for p in pages}
    for p in pages:
        hrefs = anchor_hrefs(p.html)
        assert summary[p.page_id].anchors == len(hrefs)
        assert summary[p.page_id].with_href == sum(h is not None for h in hrefs)


def test_fetch_objects_records_each_failure(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good.txt")
    with open(good, "wb") as fh:
        fh.write(b"a\tb\n")
    plan = spark.createDataFrame(
        [("d/good.txt", f"file://{good}"), ("d/missing.txt", f"file://{scratch_dir}/missing.txt"),
         ("d/bad", "notascheme://x")],
        "key string, url string",
    )
    got = {r.key: r for r in fetch_objects(plan, max_concurrent=2, timeout=5).collect()}
    assert bytes(got["d/good.txt"].content) == b"a\tb\n" and got["d/good.txt"].error is None
    assert got["d/missing.txt"].content is None and got["d/missing.txt"].error
    assert got["d/bad"].error


def test_downloads_stream_and_resume(spark, scratch_dir):
    # Made up: the connection breaks after every chunk of a file that is several chunks long.
    data = bytes(range(256)) * 40

    def breaking(url, start, timeout, headers):
        if url == "x:never":
            raise ConnectionError("refused")
        yield data[start : start + 4000]
        if start + 4000 < len(data):
            raise ConnectionError("cut off")

    target = os.path.join(scratch_dir, "downloads")
    plan = spark.createDataFrame([("d/long", "x:long"), ("d/never", "x:never"), ("../out", "x:long")], "key string, url string")
    got = {r.key: r for r in download_objects(plan, target, reader=breaking).collect()}
    assert (got["d/long"].hash, got["d/long"].size, got["d/long"].resumed) == (hashlib.md5(data).hexdigest(), len(data), 2)
    assert "refused" in got["d/never"].error and got["../out"].error
    assert list_objects(target) == ["d/long"]
    with open(os.path.join(target, "d/long"), "rb") as fh:
        assert fh.read() == data
    copy = spark.createDataFrame([("copy", f"file://{target}/d/long")], "key string, url string")
    assert download_objects(copy, target).first().hash == hashlib.md5(data).hexdigest()
    assert b"".join(read_from(f"file://{target}/copy", 10_000, 5, {})) == data[10_000:]


def test_requests_carry_parameters_headers_and_chosen_names(spark):
    # Made-up requests; the opener answers with what it was asked.
    plan = spark.createDataFrame(
        [("p/data", "p", "http://h.example/a?x=1#top", {"y": "a b"}, {"Accept": "text/csv"}), ("p/b", "p", "http://h.example/b", None, None)],
        "key string, dataset string, url string, params map<string,string>, headers map<string,string>",
    )
    renamed = rename_downloads(plan, spark.createDataFrame([("http://h.example/a?x=1#top", "people.json")], "url string, name string"))
    fetched = fetch_objects(renamed, opener=lambda url, timeout, headers: f"{url} {headers}".encode()).collect()
    assert {(r.key, r.dataset, bytes(r.content).decode()) for r in fetched} == {
        ("p/people.json", "p", "http://h.example/a?x=1&y=a+b#top {'Accept': 'text/csv'}"),
        ("p/b", "p", "http://h.example/b {}"),
    }


def _python_plan(pages):
    """Plan, collisions, summaries and changes by the written rules, in plain Python."""
    from urllib.parse import urlparse as _parse

    def name_of(url):
        rest = url.split("//", 1)[1] if "//" in url else url.split(":", 1)[-1]
        path = rest[rest.find("/"):] if "/" in rest else ""
        for stop in "?#;":
            path = path.split(stop, 1)[0]
        return path.rsplit("/", 1)[-1]

    kept = {p.page_id: _python_rules(p.url, anchor_hrefs(p.html)) for p in pages}
    latest = {}
    for p in pages:
        best = latest.get(p.url)
        if best is None or (p.fetched_at, p.page_id) > (best.fetched_at, best.page_id):
            latest[p.url] = p
    named = []
    for p in latest.values():
        dataset = [s for s in _parse(p.url).path.split("/") if s][-1]
        for pos, href, url in kept[p.page_id]:
            n = name_of(url)
            if n:
                named.append((f"{dataset}/{n}", dataset, p.page_id, pos, url))
    plan = {}
    for row in named:
        if row[0] not in plan or (row[3], row[2]) < (plan[row[0]][3], plan[row[0]][2]):
            plan[row[0]] = row
    urls = {}
    for key, *_, url in named:
        urls.setdefault(key, set()).add(url)
    collisions = {k: sorted(v) for k, v in urls.items() if len(v) >= 2}
    return kept, plan, collisions, name_of


def test_plan_queries_follow_python_rules(spark):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root(), folder)
        pages = spark.read.parquet(f"{root}/listing_pages.parquet").collect()
        kept, plan, collisions, name_of = _python_plan(pages)
        got_plan = {r.key: tuple(r) for r in plans.plan_downloads(spark, root).collect()}
        assert got_plan == plan
        got_coll = {r.key: list(r.urls) for r in plans.colliding_download_names(spark, root).collect()}
        assert got_coll == collisions
        assert {r.key: r.n_urls for r in plans.colliding_download_names(spark, root).collect()} == {
            k: len(v) for k, v in collisions.items()
        }
        summary = {r.page_id: (r.kept, r.planned) for r in plans.listing_link_summary(spark, root).collect()}
        for p in pages:
            names = {name_of(u) for _, _, u in kept[p.page_id]} - {""}
            assert summary[p.page_id] == (len(kept[p.page_id]), len(names))
        staged = {r.key for r in spark.read.parquet(f"{root}/fetched_files.parquet").select("key").collect()}
        want_missing = {k: row[4] for k, row in plan.items() if k not in staged}
        assert {r.key: r.url for r in plans.planned_not_staged(spark, root).collect()} == want_missing
        by_url = {}
        for p in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
            by_url.setdefault(p.url, []).append(p)
        want_changes = set()
        for url, seq in by_url.items():
            for before, after in zip(seq, seq[1:]):
                a = {u for _, _, u in kept[before.page_id]}
                b = {u for _, _, u in kept[after.page_id]}
                want_changes |= {(url, after.page_id, u, "added") for u in b - a}
                want_changes |= {(url, after.page_id, u, "removed") for u in a - b}
        assert {tuple(r) for r in plans.listing_changes(spark, root).collect()} == want_changes


def test_incremental_fetch_reasons(spark):
    # A made-up listing with good, odd and missing stamps.
    stamps = {
        "new": "3/14/2026 9:05 AM 12345", "failed": "3/14/2026 12:05 AM 1", "fresh": " 3/14/2026\n9:04   AM\t7 ", "changed": "3/14/2026 12:00 PM 8",
        "no_day": "2/30/2026 9:05 AM 9", "no_hour": "3/14/2026 13:05 AM 9", "words": "on 3/14/2026 9:05 AM 9", "two": "3/14/2026 9:05 AM 9 3/14/2026 9:05 AM 9",
    }
    html = "<pre>" + "<br>".join(f'{text} <a href="{name}">{name}</a>' for name, text in stamps.items()) + '<br>3/14/2026 9:05 AM 9 <!-- x --> <a href="cut">cut</a>'
    at = lambda h, m: dt.datetime(2026, 3, 14, h, m)
    pages = spark.createDataFrame([(1, "https://h.example.org/s/ds/", at(0, 0), html)], "page_id long, url string, fetched_at timestamp, html string")
    staged = [(f"ds/{name}", None, bytearray(b"x"), at(9, 5)) for name in [*stamps, "cut"] if name not in ("new", "failed")]
    staged += [("ds/failed", "HTTP 500", None, at(23, 0)), ("other/new", None, bytearray(b"x"), at(9, 5))]
    plan = links.plan_incremental_fetch(pages, spark.createDataFrame(staged, "key string, error string, content binary, fetched_at timestamp"))
    assert {r.key[3:]: (r.reason, r.modified, r.size) for r in plan.collect()} == {
        "new": ("new", at(9, 5), 12345), "failed": ("failed", at(0, 5), 1), "changed": ("changed", at(12, 0), 8),
        **dict.fromkeys(["no_day", "no_hour", "words", "two", "cut"], ("undated", None, None)),
    }
