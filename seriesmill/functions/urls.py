"""URL helpers for listing links.

Resolution of a relative reference against its page follows the standard
algorithm (``urllib.parse.urljoin``) in an Arrow-batched pandas UDF; the parts the
filters need - authority, path, object name - are plain regular expressions in the
JVM, so text a strict URL parser would reject (spaces, stray '%') still passes.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _join(base: str | None, ref: str | None) -> str | None:
    if base is None or ref is None:
        return None
    try:
        return urljoin(base, ref)
    except ValueError:
        # An unparsable reference (such as a broken IPv6 host) resolves to nothing.
        return None


@F.pandas_udf(StringType())
def resolve_url(base: pd.Series, ref: pd.Series) -> pd.Series:
    """Absolute URL of ``ref`` relative to ``base``; null when it cannot be resolved."""
    return pd.Series([_join(b, r) for b, r in zip(base, ref)])


def authority(url) -> Column:
    """Text between the first '//' and the next '/', '?' or '#'; '' when there is no '//'."""
    return F.regexp_extract(_col(url), r"//([^/?#]*)", 1)


def url_path(url) -> Column:
    """Path part of an absolute URL, ending before the first '?', '#' or ';'."""
    return F.regexp_extract(_col(url), r"^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#;]*)", 1)


def last_path_segment(url) -> Column:
    """Object name a download would use: the last '/'-segment of the path (not decoded)."""
    return F.substring_index(url_path(url), "/", -1)


def last_nonempty_segment(url) -> Column:
    """The last non-empty '/'-segment of the path, e.g. the folder of a listing URL."""
    segments = F.filter(F.split(url_path(url), "/"), lambda s: s != "")
    return F.element_at(segments, -1)
