"""URL filtering: explicit host and path rules, and boosted trees for all other URLs.

The trees see only how a URL is written: lengths, depth, digit share, character
entropy, parameter counts, and how common its host suffix is and how often labelled
URLs under that suffix were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.text import UPPER
from seriesmill.tables import read_table

RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TRAINING_ROWS = 20_000
FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_labels", "longest_label", "digit_ratio",
    "hyphens", "entropy", "parameters", "fragment", "suffix_share", "suffix_blocked",
]


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(``rule``, ``verdict``) of the longest rule that fits, else null.

    A rule ``host/path`` fits its host and every subdomain when the URL's path starts with
    the rule's.  Of equal rules the first one counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features of ``url`` (null counts as empty) and ``suffix``, the
    host's last two labels."""
    url, host, path = F.coalesce("url", F.lit("")), url_host(F.col("url")), url_path(F.col("url"))
    length = F.greatest(F.char_length(url), F.lit(1))
    others = lambda pattern: F.char_length(url) - F.char_length(F.regexp_replace(url, pattern, ""))
    share = lambda c: (F.char_length(url) - F.char_length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))
    )
    labels = F.split(host, r"\.")
    return urls.select(
        "*",
        F.char_length(url).alias("url_length"),
        F.char_length(host).alias("host_length"),
        F.char_length(path).alias("path_length"),
        F.size(F.filter(F.split(path, "/"), lambda x: x != "")).alias("depth"),
        F.size(labels).alias("host_labels"),
        F.array_max(F.transform(labels, F.char_length)).alias("longest_label"),
        (others("[0-9]") / length).alias("digit_ratio"),
        others("-").alias("hyphens"),
        entropy.alias("entropy"),
        F.size(F.filter(F.split(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&"), lambda x: x != "")).alias("parameters"),
        url.contains("#").cast("int").alias("fragment"),
        F.substring_index(host, ".", -2).alias("suffix"),
    )


class UrlFilter:
    """Boosted trees over lexical features, with the suffix statistics they were fitted with."""

    def __init__(self, model: GBTClassificationModel, suffixes: DataFrame, blocked_share: float):
        self.model, self.suffixes, self.blocked_share = model, suffixes, blocked_share

    def score(self, urls: DataFrame) -> DataFrame:
        """Adds ``block_probability`` to rows with a ``url`` column; all rows come back.

        Other columns may have any names: they stay apart from the features.
        """
        from pyspark.ml.functions import vector_to_array

        rows = urls.select("url", F.struct(*urls.columns).alias("_row"))
        ready = _assembled(lexical_features(rows), self.suffixes, self.blocked_share)
        scored = self.model.transform(ready).withColumn("block_probability", vector_to_array("probability")[1])
        return scored.select("_row.*", "block_probability")


def _assembled(rows: DataFrame, suffixes: DataFrame, blocked_share: float) -> DataFrame:
    filled = rows.join(suffixes, "suffix", "left").fillna({"suffix_share": 0.0, "suffix_blocked": blocked_share})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)


def train_url_filter(labelled: DataFrame, urls: DataFrame, training_rows: int = TRAINING_ROWS, trees: int = 10, depth: int = 4) -> UrlFilter | None:
    """Fits the trees on rows of (``url``, ``blocked`` 0 or 1); null labels are left out.

    Suffix counts come from all of ``urls`` and all labels; the trees are fitted on at most
    ``training_rows`` labelled URLs, those with the smallest hashes.  Returns None without
    labels of both kinds.
    """
    known = labelled.where("blocked IS NOT NULL AND url IS NOT NULL").select("url", F.col("blocked").cast("double").alias("blocked"))
    n, blocked = known.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
    if not 0 < blocked < n:
        return None
    suffix = F.substring_index(url_host(F.col("url")), ".", -2).alias("suffix")
    total = urls.count()
    seen = urls.select(suffix).groupBy("suffix").agg((F.count("*") / F.lit(float(max(total, 1)))).alias("suffix_share"))
    rates = known.select(suffix, "blocked").groupBy("suffix").agg(
        ((F.sum("blocked") + F.lit(10.0 * blocked / n)) / (F.count("*") + 10)).alias("suffix_blocked")
    )
    suffixes = seen.join(rates, "suffix", "left")
    sample = known.orderBy(F.xxhash64("url"), "url").limit(training_rows)
    ready = _assembled(lexical_features(sample), suffixes, blocked / n).select("features", F.col("blocked").alias("label"))
    trees_of = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=7, stepSize=0.3, cacheNodeIds=False)
    return UrlFilter(trees_of.fit(ready.coalesce(6)), suffixes, blocked / n)


def judge_urls(urls: DataFrame, rules=RULES, threshold: float = 0.5) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to rows with a ``url``.

    A fitting rule decides; its verdicts also label the URLs that the trees learn from, and the
    trees decide the rest.  Columns of these names are replaced, whatever else the table holds stays.  Without both kinds of verdict among the rules' URLs the rest is allowed.
    """
    own = ["host", "path", "rule", "verdict", "block_probability"]
    kept = [c for c in urls.columns if c.lower() not in own]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    ruled = urls.select(*kept, host.alias("host"), path.alias("path")).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.select("url", (F.col("_rule.verdict") == "block").cast("double").alias("blocked"))
    model = train_url_filter(labelled, urls.select("url"))
    scored = model.score(ruled) if model else ruled.withColumn("block_probability", F.lit(0.0))
    learned = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return scored.select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"), "block_probability"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every crawled page's host, path, deciding rule and verdict."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_probability")
