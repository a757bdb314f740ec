"""Population documents from the JSON API: envelope checks and flattening.

A document is one JSON object per row, ``{"data": [{"Year": .., "Population": ..}, ..],
"annotations": {..}, "page": {..}, "columns": [..]}``.  Numbers follow the lenient
rules of :mod:`seriesmill.functions.numbers`.  Each document is parsed inside the
task that holds its row, so the work spreads with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.json_text import is_json_object, parses_as_json
from seriesmill.functions.numbers import lenient_bigint, lenient_int

# Fields are read as text so that numbers, numeric strings and junk all survive the
# parse and are judged afterwards by the lenient rules.
RECORD_SCHEMA = "struct<Year: string, Population: string>"
NATIONAL_DOC_ID = 1


def staged_document(staged: DataFrame, dataset: str = "population") -> DataFrame:
    """The latest staged population file that holds a JSON object, as the national document
    (``doc_id, body``); no row without one."""
    files = staged.where((F.col("dataset") == dataset) & F.col("error").isNull()).select(
        F.col("content").cast("string").alias("body"), "fetched_at", "key"
    )
    latest = files.where(is_json_object("body")).orderBy(F.desc("fetched_at"), "key").limit(1)
    return latest.select(F.lit(NATIONAL_DOC_ID).cast("bigint").alias("doc_id"), "body")


def population_requests(docs: DataFrame, headers: dict[str, str]) -> DataFrame:
    """One request (``key, url, params, headers``) per address that documents came from.

    The address's query becomes the request's parameters; where it repeats a name or is not
    well-formed it stays part of the address.  Answers are stored under the area's name as last
    reported and a hash of the address, since areas may share a name.
    """
    sources = docs.where("source_url IS NOT NULL").groupBy("source_url").agg(F.max_by("geo_name", "fetched_at").alias("area"))
    query = F.split(F.regexp_extract("source_url", r"\?([^#]*)", 1), "&")
    part = lambda i: F.transform(query, lambda p: F.try_url_decode(F.get(F.split(p, "=", 2), F.lit(i))))
    names, values = part(0), part(1)
    plain = ~F.exists(F.concat(names, values), lambda x: x.isNull()) & (F.size(F.array_distinct(names)) == F.size(names))
    area = F.trim(F.regexp_replace(F.lower(F.coalesce("area", F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return sources.select(
        F.concat(F.lit("population/"), F.replace(area, F.lit(" "), F.lit("-")), F.lit("-"), F.substring(F.md5(F.col("source_url").cast("binary")), 1, 12), F.lit(".json")).alias("key"),
        F.when(plain, F.regexp_replace("source_url", r"\?[^#]*", "")).otherwise(F.col("source_url")).alias("url"),
        F.when(plain, F.map_from_arrays(names, values)).alias("params"),
        F.create_map(*[F.lit(x) for pair in headers.items() for x in pair]).cast("map<string,string>").alias("headers"),
    )


def explode_records(documents: DataFrame, field: str = "data", keep=("doc_id",)) -> DataFrame:
    """One row per element of the array ``field`` (as ``pos, rec``); none for a null or empty array."""
    return documents.select(*keep, F.posexplode(F.col(field)).alias("pos", "rec"))


def project_population(records: DataFrame, keep=("doc_id", "pos")) -> DataFrame:
    """``year`` and ``population`` from each record's ``Year`` and ``Population``, read leniently."""
    return records.select(
        *keep,
        lenient_int("rec.Year").alias("year"),
        lenient_bigint("rec.Population").alias("population"),
    )


def population_by_year(docs: DataFrame) -> DataFrame:
    """One row per element of ``data`` of every well-formed document.

    Columns ``doc_id, pos, year, population``; malformed bodies and missing, null,
    empty or non-array ``data`` give no rows; repeated elements stay repeated.
    """
    elements = F.from_json("body", "struct<data: array<string>>").getField("data")
    parsed = docs.where(is_json_object("body")).select(
        "doc_id", F.struct(F.transform(elements, lambda r: F.from_json(r, RECORD_SCHEMA)).alias("data")).alias("doc")
    )
    records = explode_records(parsed, "doc.data").withColumn("pos", F.col("pos").cast("int"))
    return project_population(records)


def document_population(docs: DataFrame, doc_id: int = NATIONAL_DOC_ID) -> DataFrame:
    """``year, population`` rows of one document, as the reports use them."""
    return population_by_year(docs.where(F.col("doc_id") == doc_id)).select("year", "population")


def document_envelope(docs: DataFrame) -> DataFrame:
    """Envelope of every document: validity, record count, link, column names, page limit."""
    valid = is_json_object("body")
    data = F.get_json_object("body", "$.data")
    columns = F.from_json(F.get_json_object("body", "$.columns"), "array<string>")
    return docs.select(
        "doc_id",
        valid.alias("valid_json"),
        F.when(valid, F.json_array_length(data).cast("bigint")).alias("n_records"),
        F.when(valid, F.get_json_object("body", "$.annotations.dataset_link")).alias("dataset_link"),
        F.when(valid & F.get_json_object("body", "$.columns").startswith("["), columns).alias("column_names"),
        F.when(valid, F.get_json_object("body", "$.page.limit").try_cast("bigint")).alias("page_limit"),
    )


def document_quality(docs: DataFrame) -> DataFrame:
    """Per document: validity, record count, unusable years and figures, repeated years."""
    envelope = docs.select(
        "doc_id",
        is_json_object("body").alias("valid_json"),
        F.coalesce(
            F.when(is_json_object("body"), F.json_array_length(F.get_json_object("body", "$.data"))),
            F.lit(0),
        )
        .cast("bigint")
        .alias("records"),
    )
    rows = population_by_year(docs)
    year_counts = Window.partitionBy("doc_id", "year")
    flagged = rows.withColumn(
        "_repeated", F.col("year").isNotNull() & (F.count(F.lit(1)).over(year_counts) > 1)
    )
    per_doc = flagged.groupBy("doc_id").agg(
        F.count_if(F.col("year").isNull()).alias("bad_year"),
        F.count_if(F.col("population").isNull()).alias("bad_population"),
        F.count_if("_repeated").alias("repeated_years"),
    )
    return (
        envelope.join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            "valid_json",
            "records",
            F.coalesce("bad_year", F.lit(0)).cast("bigint").alias("bad_year"),
            F.coalesce("bad_population", F.lit(0)).cast("bigint").alias("bad_population"),
            F.coalesce("repeated_years", F.lit(0)).cast("bigint").alias("repeated_years"),
        )
    )


def usable_years(rows: DataFrame, keys=("doc_id",)) -> DataFrame:
    """Rows with year and population, dropping years that occur more than once per key."""
    complete = rows.where(F.col("year").isNotNull() & F.col("population").isNotNull())
    w = Window.partitionBy(*keys, "year")
    return complete.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") == 1).drop("_n")


def population_growth(docs: DataFrame) -> DataFrame:
    """Year-on-year change per document: population, the previous year's and the growth rate."""
    rows = usable_years(population_by_year(docs)).select("doc_id", "year", "population")
    w = Window.partitionBy("doc_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_pop = F.lag("population").over(w)
    with_prev = rows.withColumn(
        "prev_population", F.when(prev_year == F.col("year") - 1, prev_pop)
    )
    return with_prev.select(
        "doc_id",
        "year",
        "population",
        "prev_population",
        F.try_divide(
            (F.col("population") - F.col("prev_population")).cast("double"),
            F.col("prev_population").cast("double"),
        ).alias("growth"),
    )


def latest_by_area(docs: DataFrame) -> DataFrame:
    """Population per area and year from each area's most recent parsable document.

    When a year repeats inside the chosen document, the greatest figure wins.
    """
    valid = docs.where(parses_as_json("body"))
    chosen = valid.groupBy("geo_name").agg(
        F.max(F.struct("fetched_at", "doc_id")).getField("doc_id").alias("doc_id")
    )
    picked_docs = valid.join(chosen, ["geo_name", "doc_id"], "left_semi")
    rows = population_by_year(picked_docs).where(
        F.col("year").isNotNull() & F.col("population").isNotNull()
    )
    per_year = rows.groupBy("doc_id", "year").agg(F.max("population").alias("population"))
    return per_year.join(chosen, "doc_id").select("geo_name", "year", "doc_id", "population")
