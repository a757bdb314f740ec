"""Object-store event notifications carried in queue message bodies.

A body is ``{"Records": [{"eventName", "eventTime", "s3": {"bucket": {"name"},
"object": {"key", "size"}}}, ...]}``.  Every leaf is read as text, so odd types
never void a whole record, and judged afterwards.  Keys stay URL-encoded, exactly
as the store announced them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmill.functions.json_text import is_json_object

RECORD_SCHEMA = (
    "struct<eventName: string, eventTime: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: string>>>"
)
ZONE_SUFFIX = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_records(body) -> Column:
    """The ``Records`` array of a well-formed body, else null; odd elements count with null fields."""
    col = _col(body)
    elements = F.from_json(col, "struct<Records: array<string>>").getField("Records")
    return F.when(is_json_object(col), F.transform(elements, lambda r: F.from_json(r, RECORD_SCHEMA)))


def event_time(text) -> Column:
    """ISO-8601 text as a UTC timestamp; text without a zone is read as UTC; junk is null."""
    col = _col(text)
    zoned = F.when(col.rlike(ZONE_SUFFIX), col).otherwise(F.concat(col, F.lit("Z")))
    return zoned.try_cast("timestamp")
