"""Toxicity grading by cumulative-link ordinal regression on the words of a text.

Features are the words that occur and their openings of four and six characters, which
stand for a word's other forms.  One weight per feature is shared by all severity
thresholds.  A lasso penalty leaves weights only to features that tell grades apart, so
clean texts score near zero however long they are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.licenses import words_of
from seriesmill.llm.text import word_line
from seriesmill.session import ensure_checkpoint_dir
from seriesmill.tables import read_table

TRAINING_DOCS = 10_000
LEAST_DEVIATIONS = 4.0
REJECTED_FROM = 0.5
OPENINGS = (4, 6)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features_of(text: str | None) -> set[str]:
    """The different words of a text, and the openings of longer words marked by a star."""
    words = b" ".join(set(words_of(text))).decode("utf-8", "surrogatepass").split(" ")
    return {*words, *(w[:n] + "*" for n in OPENINGS for w in words if len(w) > n)} - {""}


@dataclass
class SeverityModel:
    """P(grade <= k) = sigmoid(threshold k - sum of feature weights)."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)
    grades: list[int] = field(default_factory=lambda: [0])

    def expected(self, text: str | None) -> float:
        """Expected grade of a text; null and empty texts have no words but the thresholds' prior."""
        score = sum(self.weights[w] for w in self.weights.keys() & features_of(text))
        above = _sigmoid(score - np.array(self.thresholds))
        return float(self.grades[0] + (above * np.diff(self.grades)).sum())


def fit_ordinal(docs: np.ndarray, words: np.ndarray, n_words: int, grades: np.ndarray, penalty: float = 1e-4, rounds: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for rows whose words are given as (row, word) pairs.

    ``grades`` are 0 to K-1.  Proximal gradient steps with momentum on the mean negative log-likelihood.
    """
    n, top = len(grades), int(grades.max())
    weights, cuts = np.zeros(n_words), np.log(np.cumsum(np.bincount(grades))[:-1] / np.maximum(n - np.cumsum(np.bincount(grades))[:-1], 1))
    moved_w, moved_c, momentum = weights.copy(), cuts.copy(), 1.0
    step = 4.0 / (1 + np.bincount(docs, minlength=n).mean() * 0.05)
    previous = earlier = np.inf
    for turn in range(rounds):
        score = np.bincount(docs, moved_w[words], n)
        below = _sigmoid(np.append(moved_c, np.inf)[grades] - score)
        under = np.where(grades > 0, _sigmoid(np.concatenate([[-np.inf], moved_c])[grades] - score), 0.0)
        chance = np.maximum(below - under, 1e-12)
        loss = -np.log(chance).mean() + penalty * np.abs(moved_w).sum()
        if loss > previous + 1e-9:
            step, momentum, moved_w, moved_c = step / 2, 1.0, weights.copy(), cuts.copy()
            previous = np.inf
            continue
        previous = loss
        if turn % 50 == 0:
            if earlier - loss < 1e-6:
                break
            earlier = loss
        high, low = below * (1 - below) / chance, under * (1 - under) / chance
        slope = np.bincount(words, (high - low)[docs], n_words) / n
        cut_slope = np.array([(low[grades == k + 1].sum() - high[grades == k].sum()) / n for k in range(top)])
        after = moved_w - step * slope
        after = np.sign(after) * np.maximum(np.abs(after) - step * penalty, 0)
        cuts_after = np.maximum.accumulate(moved_c - step * cut_slope + 1e-6 * np.arange(top))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        moved_w, moved_c = after + pull * (after - weights), np.maximum.accumulate(cuts_after + pull * (cuts_after - cuts) + 1e-6 * np.arange(top))
        weights, cuts, momentum = after, cuts_after, following
    return weights, cuts


def train_severity(graded: DataFrame) -> SeverityModel:
    """Fits the model on all rows of ``text`` and whole-number ``grade``, larger being more severe.

    The rows must be few enough for one machine; see ``labelled_severity``.  Features are those whose
    rows differ from the mean grade by at least four standard errors, which chance alone rarely
    reaches.  Equal rows count once and rows with a null grade are left out; with fewer than two
    grades every text gets the only grade, or 0.
    """

    def opening(n: int):
        return F.transform(F.filter("words", lambda w: F.char_length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    ensure_checkpoint_dir(graded.sparkSession)
    sample = (
        graded.where("grade IS NOT NULL").select(F.col("grade").cast("int").alias("grade"), word_line(F.col("text")).alias("line"))
        .select("grade", F.array_distinct(F.split(F.rtrim("line"), " ")).alias("words"), F.xxhash64("line", "grade").alias("row"))
        .withColumn("words", F.array_distinct(F.concat("words", *[opening(n) for n in OPENINGS])))
        .dropDuplicates(["row"]).checkpoint()
    )
    grades = sample.select("row", "grade").toPandas()
    kinds = np.unique(grades["grade"])
    if len(kinds) < 2:
        return SeverityModel(grades=[int(kinds[0])] if len(kinds) else [0])
    mean, spread = float(grades["grade"].mean()), float(grades["grade"].std())
    pairs = sample.select("row", "grade", F.explode("words").alias("word")).where("word != ''")
    errors = F.abs(F.col("m") - mean) / spread * F.sqrt("n")
    telling = (
        pairs.groupBy("word").agg(F.count("*").alias("n"), F.avg("grade").alias("m")).where(F.col("n") >= 5)
        .where(errors >= LEAST_DEVIATIONS)
    )
    table = pairs.join(telling.select("word"), "word").select("row", "word").toArrow().to_pandas()
    names, word = np.unique(table["word"].to_numpy(str), return_inverse=True)
    rows = pd.Series(np.arange(len(grades)), index=grades["row"])
    weights, cuts = fit_ordinal(rows[table["row"]].to_numpy(), word, len(names), np.searchsorted(kinds, grades["grade"]))
    return SeverityModel({str(w): float(x) for w, x in zip(names, weights) if x}, cuts.tolist(), kinds.astype(int).tolist())


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``severity``, the expected grade of ``text`` (replaced if there)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def expected(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.expected(t) for t in texts], dtype="float64")

    return docs.withColumn("severity", expected(F.col("text").cast("string")))


def labelled_severity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Training rows from labels: grade 0 for clean texts and 1 for toxic ones.

    At most ``training_docs`` labels take part, those with the smallest hashes of their ids.  They are
    chosen before any text is read and sent to the documents, so only their texts travel.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(F.col("doc_id").alias("_doc"), F.col("toxic").cast("int").alias("grade"))
        .orderBy(F.xxhash64("_doc"), "_doc", "grade").limit(training_docs)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_doc")).select("text", "grade")


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected as toxic."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_severity(labelled_severity(docs, read_table(spark, root, "labels")))
    return grade_severity(docs, model).select("doc_id", "severity", (F.col("severity") >= REJECTED_FROM).alias("toxic"))
