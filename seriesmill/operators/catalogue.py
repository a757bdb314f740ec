"""Dataset-level summaries of the landed observations, exact and approximate.

The dataset of a row is the folder part of its ``file_key``.  A dataset can hold a
large share of all rows, so every aggregate here combines map-side (partial
aggregation, mergeable sketches) before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.numbers import is_nan_safe
from seriesmill.functions.text import dataset_of_file_key, strip_blanks


def dataset_summary(rows: DataFrame) -> DataFrame:
    """Per dataset: files, trimmed series, rows, year span and latest load."""
    tagged = rows.select(
        dataset_of_file_key("file_key").alias("dataset"),
        "file_key",
        strip_blanks("series_id").alias("series_id"),
        "year",
        "loaded_at",
    )
    return tagged.groupBy("dataset").agg(
        F.countDistinct("file_key").alias("files"),
        F.countDistinct("series_id").alias("series"),
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("loaded_at").alias("last_load"),
    )


def footnote_code_counts(rows: DataFrame) -> DataFrame:
    """Rows carrying each footnote code per dataset; combined lists are split at ','."""
    codes = F.array_distinct(
        F.filter(F.transform(F.split("footnote_codes", ","), lambda s: strip_blanks(s)), lambda s: s != "")
    )
    exploded = rows.where(F.col("footnote_codes").isNotNull()).select(
        dataset_of_file_key("file_key").alias("dataset"), F.explode(codes).alias("code")
    )
    return exploded.groupBy("dataset", "code").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_series(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trimmed series per dataset."""
    return rows.groupBy(dataset_of_file_key("file_key").alias("dataset")).agg(
        F.approx_count_distinct(strip_blanks("series_id"), rsd).cast("bigint").alias("approx_series")
    )


def approx_value_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of finite values per dataset.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most n / accuracy, and every answer is a value present in the data.
    """
    finite = rows.where(F.col("value").isNotNull() & ~is_nan_safe("value"))
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        finite.groupBy(dataset_of_file_key("file_key").alias("dataset"))
        .agg(q.alias("_q"))
        .select("dataset", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def _misra_gries(summary: pa.Table, counters: int) -> pa.Table:
    """Adds the counts ``c`` up by series and keeps at most ``counters``, each lowered by the largest count left out."""
    summed = summary.group_by("series_id", use_threads=False).aggregate([("c", "sum")]).rename_columns(["series_id", "c"])
    if len(summed) <= counters:
        return summed
    ordered = summed.sort_by([("c", "descending")])
    lowered = ordered.set_column(1, "c", pc.subtract(ordered["c"], ordered["c"][counters]))
    return lowered.slice(0, counters).filter(pc.field("c") > 0)


def approx_top_series_by_rows(
    rows: DataFrame, top: int = 50, counters: int = 4000, min_share: float = 0.019
) -> DataFrame:
    """Heavy-hitter series by row count from mergeable Misra-Gries summaries.

    Each partition keeps at most ``counters`` counters while it reads, however many series
    there are; each is an undercount by at most (partition rows) / (counters + 1).  Summing the
    summaries by series therefore undercounts by at most N / (counters + 1) - well
    inside 0.1% of N.  A series estimated at ``min_share`` of N or more truly holds
    at least that share, and every series above 2% of N clears the threshold.
    Only the summaries, never the rows, are shuffled.
    """
    series = rows.select(strip_blanks("series_id").alias("series_id"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, size = None, [], 0
        for batch in batches:
            seen = pa.table({"series_id": batch["series_id"], "c": pa.repeat(pa.scalar(1, pa.int64()), len(batch))})
            waiting.append(seen.group_by("series_id", use_threads=False).aggregate([("c", "sum")]).rename_columns(["series_id", "c"]))
            size += len(waiting[-1])
            if size > 16 * counters:
                summary = _misra_gries(pa.concat_tables(waiting), counters)
                waiting, size = [summary], len(summary)
        if waiting:
            yield from _misra_gries(pa.concat_tables(waiting), counters).to_batches()

    n_total = rows.count()
    merged = series.mapInArrow(summarise, "series_id string, c bigint").groupBy("series_id").agg(
        F.sum("c").alias("approx_rows")
    )
    return (
        merged.where(F.col("approx_rows") >= F.lit(n_total * min_share))
        .orderBy(F.col("approx_rows").desc(), "series_id")
        .limit(top)
        .select("series_id", "approx_rows")
    )


def stale_series(rows: DataFrame) -> DataFrame:
    """Series whose latest year lags the latest year of their dataset (likely discontinued).

    Per (dataset, trimmed series) the latest non-null year is found with a keyed
    aggregate; the per-dataset maximum is a second, much smaller aggregate joined back.
    """
    per_series = (
        rows.where(F.col("year").isNotNull())
        .select(dataset_of_file_key("file_key").alias("dataset"), strip_blanks("series_id").alias("series_id"), "year")
        .groupBy("dataset", "series_id")
        .agg(F.max("year").alias("last_year"))
    )
    per_dataset = per_series.groupBy("dataset").agg(F.max("last_year").alias("dataset_last_year"))
    return (
        per_series.join(per_dataset, "dataset")
        .where(F.col("last_year") < F.col("dataset_last_year"))
        .select(
            "dataset",
            "series_id",
            "last_year",
            "dataset_last_year",
            (F.col("dataset_last_year") - F.col("last_year")).alias("years_behind"),
        )
    )
