"""The corpus pipeline: documents in, a clean and weighted training corpus out.

Each stage takes the documents its predecessor kept and returns documents with the same
columns; the last one drops what the mix leaves out and adds how many words it takes of the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.llm.decontamination import remove_contaminated
from seriesmill.llm.mixing import plan_mix
from seriesmill.llm.near_documents import drop_near_documents
from seriesmill.llm.near_lines import drop_repeated_lines
from seriesmill.llm.text import blank_word_count
from seriesmill.llm.toxicity import REJECTED_FROM, grade_severity, labelled_severity, train_severity
from seriesmill.session import run_dir
from seriesmill.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose expected severity reaches the limit."""
    model = train_severity(labelled_severity(docs, read_table(spark, root, "labels")))
    return grade_severity(docs, model).where(F.col("severity") < REJECTED_FROM).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one line of each group of near-equal lines; documents left without any text by that go."""
    left = drop_repeated_lines(docs).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_documents(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents the weighted mix takes words of, and adds how many (``taken``): fewer
    than ``size`` for a document taken in part, more for a repeated one.

    Rows that share an id and a size, or have no id, are told apart by a number.  The added columns
    replace columns of the same name.
    """
    added = ["size", "source_size", "target", "taken"]
    number = F.row_number().over(Window.partitionBy("_doc", "_size").orderBy(F.lit(0)))
    plan = plan_mix(docs).select(F.col("doc_id").alias("_doc"), F.col("size").alias("_size"), *added).withColumn("_number", number)
    sized = docs.drop(*added).withColumns({"_doc": F.col("doc_id"), "_size": blank_word_count(F.col("text"))}).withColumn("_number", number)
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("_doc", "_size", "_number")]
    return sized.alias("d").join(plan.where("taken > 0").alias("p"), same).select(*[f"d.{c}" for c in docs.columns if c not in added], *[f"p.{c}" for c in added])


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written as Parquet and read again."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
