"""Hygiene of the landed observation rows: versions, repeats, revisions and rule checks.

Landed rows carry their source file, line and load time.  A file line can be loaded
several times (an exact repeat), revised by a later load, or reach the table late
from an older load.  ``(file_key, line_no, loaded_at)`` always denotes one row, so
every reduction below keys on it, and picks versions with a ``max`` over a struct
that leads with ``loaded_at``: a hash-partitioned, map-side-combined aggregate that
needs no global sort and no per-line Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.numbers import is_nan_safe
from seriesmill.functions.text import has_padding, strip_blanks

OBSERVATION_COLUMNS = (
    "file_key",
    "line_no",
    "series_id",
    "year",
    "period",
    "value",
    "footnote_codes",
    "loaded_at",
)
LINE_KEY = ("file_key", "line_no")
ROW_KEY = ("file_key", "line_no", "loaded_at")
SERIES_KEY = ("series_id", "year", "period")

# Period codes of the source format: quarters Q01-Q05, months M01-M13, annual A01.
VALID_PERIOD_PATTERN = r"^(Q0[1-5]|M0[1-9]|M1[0-3]|A01)\z"
YEAR_RANGE = (1900, 2100)

TASK_ROWS = 500_000
SPREAD = 64


def latest_per_line(rows: DataFrame, placement: tuple[str, ...] = ()) -> DataFrame:
    """For each (file_key, line_no), the most recently loaded version of the line.

    Exact repeats collapse; an older version never replaces a newer one whatever its
    position, so the result does not depend on input order or batching.
    ``placement`` names columns that are functions of the key (such as a storage
    bucket); grouping on them too lets an existing partitioning on them serve the
    aggregation without another shuffle, and they are kept in the output.
    """
    columns = [c for c in OBSERVATION_COLUMNS if c in rows.columns]
    payload = [c for c in columns if c not in LINE_KEY]
    ordered = ["loaded_at"] + [c for c in payload if c != "loaded_at"]
    return (
        rows.groupBy(*placement, *LINE_KEY)
        .agg(F.max(F.struct(*ordered)).alias("_v"))
        .select(*placement, *LINE_KEY, *[F.col(f"_v.{c}").alias(c) for c in payload])
        .select(*placement, *columns)
    )


def series_current_values(rows: DataFrame) -> DataFrame:
    """One current value per trimmed (series_id, year, period) across all files.

    The greatest loaded_at wins, then the greatest (file_key, line_no); null and NaN
    values are kept.  Rows with a null year or period are dropped.
    """
    trimmed = rows.select(
        strip_blanks("series_id").alias("series_id"),
        "year",
        strip_blanks("period").alias("period"),
        "value",
        "footnote_codes",
        "file_key",
        "line_no",
        "loaded_at",
    ).where(F.col("year").isNotNull() & F.col("period").isNotNull())
    return (
        trimmed.groupBy(*SERIES_KEY)
        .agg(F.max(F.struct("loaded_at", "file_key", "line_no", "value", "footnote_codes")).alias("_v"))
        .select(
            *SERIES_KEY,
            F.col("_v.value").alias("value"),
            F.col("_v.footnote_codes").alias("footnote_codes"),
            F.col("_v.file_key").alias("file_key"),
            F.col("_v.loaded_at").alias("loaded_at"),
        )
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Collapse exact repeats (rows equal in file, line and load time are copies)."""
    return rows.dropDuplicates(list(ROW_KEY))


def value_revisions(rows: DataFrame) -> DataFrame:
    """Every change of value between consecutive loads of one file line.

    Null versus a number is a change; two nulls or two NaN are not.
    """
    versions = distinct_rows(rows).select(*LINE_KEY, "series_id", "value", "loaded_at")
    w = Window.partitionBy(*LINE_KEY).orderBy("loaded_at")
    paired = versions.select(
        *LINE_KEY,
        "series_id",
        F.lag("loaded_at").over(w).alias("old_loaded_at"),
        F.col("loaded_at").alias("new_loaded_at"),
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
    )
    return paired.where(
        F.col("old_loaded_at").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    ).select(
        "file_key", "line_no", "series_id", "old_loaded_at", "new_loaded_at", "old_value", "new_value"
    )


def conflicting_observations(rows: DataFrame) -> DataFrame:
    """Trimmed (series, year, period) keys whose current lines disagree on the value.

    NaN counts as a value and sorts above every number.
    """
    current = latest_per_line(rows).select(
        strip_blanks("series_id").alias("series_id"),
        "year",
        strip_blanks("period").alias("period"),
        "value",
    )
    keyed = current.where(
        F.col("year").isNotNull() & F.col("period").isNotNull() & F.col("value").isNotNull()
    )
    # Distinct values first: a pre-aggregation that also bounds each key's group.
    values = keyed.select(*SERIES_KEY, "value").distinct()
    return (
        values.groupBy(*SERIES_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def counted_copies(rows: DataFrame, placement: tuple[str, ...], flags: dict[str, Column] | None = None) -> DataFrame:
    """One row per (file, line, load) with ``_n``, its number of copies, and ``flags``, which are equal in all copies.

    Nearly all keys are different, so a task needs memory for each of its rows: rows are dealt to tasks of
    about ``TASK_ROWS``.  Copies go to several tasks first, and only their counts come together.  The result
    is partitioned by ``placement``, some of the key columns.
    """
    flags = flags or {}
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    dealt = rows.select(*ROW_KEY, *[f.alias(name) for name, f in flags.items()], F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).alias("_deal"))
    same = [F.first(name).alias(name) for name in flags]
    some = dealt.repartition(tasks, *ROW_KEY, "_deal").groupBy(*ROW_KEY, "_deal").agg(F.count(F.lit(1)).alias("_n"), *same)
    return some.repartition(tasks, *placement).groupBy(*ROW_KEY).agg(F.sum("_n").alias("_n"), *same)


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows landed more than once, identified by file, line and load time, with their count."""
    return counted_copies(rows, ROW_KEY).withColumnRenamed("_n", "copies").where(F.col("copies") >= 2)


def quality_by_file(rows: DataFrame) -> DataFrame:
    """Per file: rows, distinct lines, exact repeats, nulls, padded codes and loads.

    Copies are first reduced to one row per (file, line, load) with their count, and these to
    one row per line where they lie, so that only sums per file are left to shuffle.
    """
    flags = {
        "null_year": F.col("year").isNull(),
        "null_value": F.col("value").isNull(),
        "null_period": F.col("period").isNull(),
        "padded_series": F.coalesce(has_padding("series_id"), F.lit(False)),
        "padded_period": F.coalesce(has_padding("period"), F.lit(False)),
    }
    per_line = counted_copies(rows, LINE_KEY, flags).groupBy(*LINE_KEY).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("exact_repeats"),
        *[F.sum(F.when(F.col(name), F.col("_n")).otherwise(0)).alias(name) for name in flags],
    )
    loads = rows.select("file_key", "loaded_at").distinct().select("file_key", F.lit(1).alias("loads"))
    counts = ("rows", "lines", "exact_repeats", *flags, "loads")
    parts = per_line.withColumn("lines", F.lit(1)).unionByName(loads, allowMissingColumns=True)
    return parts.groupBy("file_key").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def rule_failures(rows: DataFrame) -> "F.Column":
    """Names of the format rules a row breaks, in rule order (empty when it is good)."""
    year = F.col("year")
    period = F.rtrim(F.col("period"))
    period_ok = F.coalesce(period.rlike(VALID_PERIOD_PATTERN), F.lit(False))
    return F.array_compact(
        F.array(
            F.when(year.isNull(), F.lit("year_null")),
            F.when(year.isNotNull() & ~year.between(*YEAR_RANGE), F.lit("year_range")),
            F.when(~period_ok, F.lit("period_bad")),
            F.when(F.col("value").isNull() | is_nan_safe("value"), F.lit("value_null")),
        )
    )


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a ``reasons`` column)."""
    checked = rows.withColumn("reasons", rule_failures(rows))
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0)
    return good, bad


def invalid_observations(rows: DataFrame) -> DataFrame:
    """One row per distinct bad row: its identity and the failed rule names."""
    _, bad = split_valid(rows)
    return bad.select(*ROW_KEY, "reasons").dropDuplicates(list(ROW_KEY))


def quarantine(rows: DataFrame, quarantine_path: str) -> DataFrame:
    """Write bad rows (all columns and their reasons) to a quarantine table; return the good rows.

    Each distinct bad row is written once per call; the good rows pass on unchanged.
    """
    good, bad = split_valid(rows)
    bad.dropDuplicates(list(ROW_KEY)).write.mode("append").parquet(quarantine_path)
    return good
