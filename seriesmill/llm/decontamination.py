"""Benchmark decontamination: find benchmark word windows in training documents.

Every run of ``size`` consecutive words of a benchmark item is a window; an item
with fewer words is one window.  A window of L words always contains a block of
``b = (L + 1) // 2`` words that starts at a multiple of b in the document, so only
those aligned blocks are looked up in the broadcast set of window blocks, and each
hit is verified by the words before and after it.  That looks at a fifth of the
positions a plain scan of ten-word windows would hash, and misses none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.text import line_word_count, word_line
from seriesmill.tables import read_table

WINDOW_WORDS = 10
BROADCAST_ROWS = 250_000


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per window and alignment: the words before, in and after its aligned block."""
    words = F.split(F.rtrim("line"), " ")

    def part(start, length):
        return F.concat_ws("", F.transform(F.slice("words", start, length), lambda w: F.concat(w, F.lit(" "))))

    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), word_line(F.col("text")).alias("line"))
        .where("line != '' AND item IS NOT NULL")
        .select("item", words.alias("words"))
        .withColumn("length", F.least(F.size("words"), F.lit(size)))
        .withColumn("block", F.expr("CAST((length + 1) DIV 2 AS INT)"))
        .withColumn("first", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
        .withColumn("offset", F.explode(F.expr("sequence(0, block - 1)")))
        .select(
            "item",
            "length",
            "block",
            "offset",
            part(F.col("first"), F.col("offset")).alias("before"),
            part(F.col("first") + F.col("offset"), F.col("block")).alias("inside"),
            part(F.col("first") + F.col("offset") + F.col("block"), F.expr("length - offset - block")).alias("after"),
        )
        .distinct()
    )


def _matches(lines: DataFrame, windows: DataFrame, block: int) -> DataFrame:
    blocks = F.regexp_extract_all("line", F.lit(f"(?:[^ ]+ ){{1,{block}}}"), F.lit(0))
    placed = (
        lines.select("doc", blocks.alias("b"))
        .select(
            "doc",
            F.posexplode(
                F.arrays_zip(
                    F.col("b").alias("here"),
                    F.concat(F.array(F.lit("")), F.col("b")).alias("left"),
                    F.slice("b", F.lit(2), F.greatest(F.size("b"), F.lit(1))).alias("right"),
                )
            ),
        )
        .select("doc", "pos", F.col("col.here").alias("inside"), F.col("col.left").alias("left"), F.coalesce("col.right", F.lit("")).alias("right"))
    )
    verified = F.concat(F.lit(" "), F.col("left")).endswith(F.concat(F.lit(" "), F.col("before"))) & F.col("right").startswith(F.col("after"))
    start = F.col("pos") * block - F.col("offset")
    return placed.join(windows.where(F.col("block") == block), "inside").where(verified).select(
        "doc", start.alias("start"), (start + F.col("length")).alias("end"), "item"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Documents that hold benchmark windows: ``doc_id``, ``spans`` (word start and end of
    every window found, sorted), ``n_hit`` (words inside any window) and ``items`` (sorted
    item ids as text).

    Documents without a window have no row, nor do null texts, texts or items without
    words, and items or documents without an id.  Repeated ids count as one document.
    The window set is broadcast up to ``broadcast_rows`` rows and joined by shuffle beyond.
    """
    windows = benchmark_windows(benchmark, size)
    sizes = {row["block"]: row["n"] for row in windows.groupBy("block").agg(F.count("*").alias("n")).collect()}
    lines = docs.select(F.col("doc_id").alias("doc"), word_line(F.col("text")).alias("line")).where("doc IS NOT NULL AND line != ''")
    if sum(sizes.values()) <= broadcast_rows:
        windows = F.broadcast(windows)
    empty = docs.sparkSession.createDataFrame([], f"doc {docs.schema['doc_id'].dataType.simpleString()}, start int, end int, item string")
    found = reduce(DataFrame.unionByName, (_matches(lines, windows, b) for b in sorted(sizes)), empty)
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("n"),
            F.greatest(s["upto"], x["end"]).alias("upto"),
        ),
        lambda s: s["n"].cast("long"),
    )
    return (
        found.groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
        .select(F.col("doc").alias("doc_id"), "spans", covered.alias("n_hit"), "items")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without those holding a benchmark window, or with only the window
    words (and what follows each up to the next word) cut out of their texts.

    All columns of ``docs`` come back; rows with a null id are never matched and stay.
    """
    found = find_contamination(docs, benchmark, size)
    if not spans_only:
        return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    marks = found.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    parts = F.regexp_extract_all("text", F.lit(gap.replace("[", "[^").replace("*", "+") + gap), F.lit(0))

    def inside(i):
        return F.exists("_spans", lambda s: (i >= s["start"]) & (i < s["end"]))

    lead = F.regexp_extract("text", r"\A" + gap, 0)
    cut = F.concat(lead, F.array_join(F.filter(parts, lambda _, i: ~inside(i)), ""))
    joined = docs.join(marks, docs["doc_id"] == marks["_doc"], "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, and a digest of the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    hits = found.select("doc_id", "n_hit", F.size("items").cast("long").alias("n_items"), F.array_join("items", ",").alias("joined"))
    return (
        docs.select("doc_id", line_word_count(word_line(F.col("text"))).alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce("joined", F.lit("")), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
