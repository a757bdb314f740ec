"""Fetching URLs inside Spark tasks with bounded concurrency.

The plan is spread over at most ``max_concurrent`` tasks and each task fetches its
URLs one after another, so no more than that many requests are in flight.  Every
URL yields one row - its bytes or the failure text - so one failure never stops
the others.  The opener is injectable (any picklable ``(url, timeout, headers) -> bytes``);
the default speaks HTTP(S) and ``file:`` URLs through the standard library.
``fetch_objects`` returns the bytes and holds one file at a time; ``download_objects`` streams
files of any size to storage in chunks and goes on after a broken connection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from seriesmill.sources.object_store import _open, object_name

FETCH_SCHEMA = "key string, url string, content binary, error string"
DOWNLOAD_SCHEMA = "key string, url string, hash string, size bigint, resumed int, error string"
USER_AGENT = "seriesmill/0.1 (dataset mirror)"
CHUNK_BYTES = 1 << 20


def with_query(url: str, params: dict[str, str]) -> str:
    """The URL with further query parameters."""
    from urllib.parse import urlencode

    if not params:
        return url
    address, mark, fragment = url.partition("#")
    return f"{address}{'&' if '?' in address else '?'}{urlencode(params)}{mark}{fragment}"


def default_opener(url: str, timeout: float, headers: dict[str, str]) -> bytes:
    import urllib.request

    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT, **headers})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        chunks = []
        while True:
            chunk = response.read(1 << 20)
            if not chunk:
                break
            chunks.append(chunk)
        return b"".join(chunks)


def describe_failure(exc: BaseException) -> str:
    import urllib.error

    if isinstance(exc, urllib.error.HTTPError):
        return f"HTTP {exc.code} {exc.reason}"
    if isinstance(exc, TimeoutError):
        return "timeout"
    return f"{type(exc).__name__}: {exc}"


def fetch_objects(
    plan: DataFrame,
    max_concurrent: int = 5,
    timeout: float = 60.0,
    opener: Callable[[str, float, dict[str, str]], bytes] | None = None,
) -> DataFrame:
    """``key, url, content, error`` for every ``key, url`` row of the plan.

    Map columns ``params`` and ``headers`` of the plan, where there are any, hold the query
    parameters and headers of each request; a ``dataset`` column comes along to the result.
    """
    fetch = opener or default_opener
    carried = [c for c in ("dataset",) if c in plan.columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.to_dict("records"):
                content = error = None
                try:
                    url = with_query(row["url"], dict(row.get("params") or {}))
                    content = fetch(url, timeout, dict(row.get("headers") or {}))
                except Exception as exc:  # recorded per URL; the others carry on
                    error = describe_failure(exc)
                yield pd.DataFrame([{"key": row["key"], "url": row["url"], "content": content, "error": error, **{c: row[c] for c in carried}}])

    requests = plan.select("key", "url", *carried, *[c for c in ("params", "headers") if c in plan.columns])
    schema = ", ".join([FETCH_SCHEMA, *[f"{c} string" for c in carried]])
    return requests.repartition(max(1, max_concurrent)).mapInPandas(run, schema)


def read_from(url: str, start: int, timeout: float, headers: dict[str, str]) -> Iterator[bytes]:
    """The bytes of a URL from ``start`` on, in chunks.

    A response that ends before its announced length raises ``ConnectionError``.  Where a server
    ignores the requested range, the bytes before ``start`` are read over.
    """
    import urllib.request

    ranged = {"Range": f"bytes={start}-"} if start else {}
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT, **headers, **ranged})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        skip = 0 if getattr(response, "status", None) == 206 else start
        announced, got = response.headers.get("Content-Length"), 0
        while chunk := response.read(CHUNK_BYTES):
            got += len(chunk)
            if len(chunk) > skip:
                yield chunk[skip:]
            skip = max(0, skip - len(chunk))
        if announced is not None and got < int(announced):
            raise ConnectionError(f"{got} of {announced} bytes arrived")


def download_objects(
    plan: DataFrame,
    target_root: str,
    max_concurrent: int = 5,
    timeout: float = 60.0,
    max_resumes: int = 5,
    reader: Callable[[str, int, float, dict[str, str]], Iterator[bytes]] | None = None,
) -> DataFrame:
    """Streams every ``key, url`` of the plan to ``target_root/key``; one outcome row per key.

    A task holds one chunk at a time, whatever the size of the file.  After a break it asks for the
    rest only, up to ``max_resumes`` times; ``resumed`` tells how often.  The bytes go to a name of
    their own that is moved into place once complete, so readers never see half a file and an
    attempt that Spark repeats starts afresh.  ``params`` and ``headers`` serve as in ``fetch_objects``.
    """
    read = reader or read_from

    def download(filesystem, path: str, url: str, headers: dict[str, str]) -> tuple[str, int, int]:
        digest, size, resumed = hashlib.md5(), 0, 0
        with filesystem.open_output_stream(path) as sink:
            while True:
                try:
                    for chunk in read(url, size, timeout, headers):
                        sink.write(chunk)
                        digest.update(chunk)
                        size += len(chunk)
                    return digest.hexdigest(), size, resumed
                except (ConnectionError, TimeoutError):
                    if resumed == max_resumes:
                        raise
                    resumed += 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        filesystem, base = _open(target_root)
        for pdf in batches:
            for row in pdf.to_dict("records"):
                done, error = (None, None, None), None
                name = object_name(row["key"])
                if name is None:
                    error = "key leaves the target root"
                else:
                    path = f"{base}/{name}"
                    part = f"{path}.{uuid.uuid4().hex}.part"
                    try:
                        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                        url = with_query(row["url"], dict(row.get("params") or {}))
                        done = download(filesystem, part, url, dict(row.get("headers") or {}))
                        filesystem.move(part, path)
                    except Exception as exc:  # recorded per URL; the others carry on
                        done, error = (None, None, None), describe_failure(exc)
                        _discard(filesystem, part)
                yield pd.DataFrame([(row["key"], row["url"], *done, error)], columns=["key", "url", "hash", "size", "resumed", "error"])

    requests = plan.select("key", "url", *[c for c in ("params", "headers") if c in plan.columns])
    return requests.repartition(max(1, max_concurrent)).mapInPandas(run, DOWNLOAD_SCHEMA)


def _discard(filesystem, part: str) -> None:
    """Removes the incomplete file of a failed download, if it was begun."""
    from pyarrow import fs

    if filesystem.get_file_info(part).type != fs.FileType.NotFound:
        filesystem.delete_file(part)
