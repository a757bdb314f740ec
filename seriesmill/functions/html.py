"""Anchor extraction from HTML pages, as an Arrow-batched pandas UDF.

Python's standard ``html.parser`` tokenises each page the way a browser-grade
parser reads markup: tag and attribute names are case-insensitive, values may be
quoted either way or unquoted, character references are decoded, and anything
inside comments or ``<script>``/``<style>`` content is not markup.  The helper is
a few lines per page; Spark spreads the pages over tasks.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []
        self.texts: list[str] = []
        self.text = ""

    def handle_data(self, data):
        self.text += data

    def _end_text(self, *_):
        self.text = ""

    handle_endtag = handle_comment = handle_decl = handle_pi = unknown_decl = _end_text

    def handle_starttag(self, tag, attrs):
        text, self.text = self.text, ""
        if tag != "a":
            return
        self.texts.append(" ".join(text.split()))
        for name, value in attrs:
            if name == "href":
                self.hrefs.append("" if value is None else value)
                return
        self.hrefs.append(None)


def _anchors(html: str | None) -> _AnchorCollector:
    parser = _AnchorCollector()
    parser.feed(html or "")
    parser.close()
    return parser


def anchor_hrefs(html: str | None) -> list[str | None]:
    """The href of every ``<a>`` start tag in document order (None when it has none)."""
    return _anchors(html).hrefs


def texts_before_anchors(html: str | None) -> list[str]:
    """The text between every ``<a>`` start tag and the tag or comment before it, in document order,
    with single blanks for white space."""
    return _anchors(html).texts


@F.pandas_udf(ArrayType(StringType()))
def anchor_hrefs_udf(pages: pd.Series) -> pd.Series:
    return pages.map(anchor_hrefs)


@F.pandas_udf(ArrayType(StringType()))
def texts_before_anchors_udf(pages: pd.Series) -> pd.Series:
    return pages.map(texts_before_anchors)
