"""Every version of a file line with the time it was valid, and what later loads changed.

A version is valid from its load until the next load that says something else.  The history
stores all versions with their load times, also those that repeat the one before: an older
version that arrives late may fall between two equal ones and split their interval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmill.functions.text import strip_blanks
from seriesmill.operators.change_log import BATCH, ChangeLog
from seriesmill.operators.observations import LINE_KEY
from seriesmill.session import ensure_checkpoint_dir

TASK_BLOCKS = 2_000_000
VERSION_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")
HISTORY_SCHEMA = (
    "file_key string, line_no bigint, loaded_at timestamp, series_id string, year int, period string, "
    "value double, footnote_codes string, opens boolean, valid_to timestamp"
)


def version_intervals(rows: DataFrame) -> DataFrame:
    """All versions in ``rows``, each once, with ``opens`` (it differs from the version before it) and
    ``valid_to`` (when the next differing version was loaded; null for the last).

    Versions compare as stored: null equals null, NaN equals NaN and padding counts.
    """
    line = Window.partitionBy(*LINE_KEY).orderBy("loaded_at")
    before = [F.lag(c).over(line).eqNullSafe(F.col(c)) for c in VERSION_COLUMNS]
    same = F.lag("loaded_at").over(line).isNotNull() & reduce(Column.__and__, before)
    # Copies are dropped while the versions of a line are brought together, so that rows are shuffled once.
    lines = rows.groupBy(*LINE_KEY).agg(F.collect_set(F.struct("loaded_at", *VERSION_COLUMNS)).alias("_versions"))
    versions = lines.select(*LINE_KEY, F.inline("_versions")).select(*LINE_KEY, "loaded_at", *VERSION_COLUMNS, (~same).alias("opens"))
    later = line.rowsBetween(1, Window.unboundedFollowing)
    return versions.withColumn("valid_to", F.min(F.when(F.col("opens"), F.col("loaded_at"))).over(later))


class ObservationHistory:
    """The history of all file lines, persisted under ``path``.

    Loads may be merged in any order, split in any way and repeated: the table is the same.
    """

    def __init__(self, spark: SparkSession, path: str):
        rule = lambda rows: version_intervals(rows).withColumn(BATCH, F.lit(None).cast("long"))
        self.log = ChangeLog(spark, path, HISTORY_SCHEMA, rule)

    def merge(self, rows: DataFrame) -> None:
        """Add the versions of a load."""
        self.log.append(version_intervals(rows))

    def read(self) -> DataFrame:
        """One row per interval: file line, ``valid_from``, ``valid_to`` and the data."""
        return self.log.read().where("opens").select(*LINE_KEY, F.col("loaded_at").alias("valid_from"), "valid_to", *VERSION_COLUMNS)

    def as_of(self, time: Column) -> DataFrame:
        """The observations as they were known at a time."""
        valid = (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))
        return self.read().where(valid).drop("valid_to")


def standing_totals(history: DataFrame, decimals: int = 6) -> DataFrame:
    """(``series_id``, ``year``, ``since``, ``until``, ``value``): yearly totals of blank-trimmed series
    and the time for which each stood; ``until`` is null for the present one.

    Each interval of the history adds its value when it begins and takes it back when it ends.  Sums
    are decimal, so nothing remains of a value that was taken back; they are rounded to ``decimals``.
    Nulls add nothing, a year of nulls totals null, and NaN (also infinite values and those beyond
    10^24) makes the total NaN for as long as it is there.
    """
    exact = F.col("value").try_cast("decimal(36,10)")
    number = F.when(F.isnan("value"), F.lit(None)).otherwise(exact)
    parts = {
        "rows": F.lit(1), "values": F.col("value").isNotNull().cast("int"),
        "odd": (F.col("value").isNotNull() & number.isNull()).cast("int"), "amount": F.coalesce(number, F.lit(0).cast("decimal(36,10)")),
    }
    changes = history.select(
        strip_blanks("series_id").alias("series_id"), "year", *[v.alias(k) for k, v in parts.items()],
        F.explode(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("sign")))).alias("e"),
    ).where("e.at IS NOT NULL")
    at_once = changes.groupBy("series_id", "year", F.col("e.at").alias("since")).agg(*[F.sum(F.col(c) * F.col("e.sign")).alias(c) for c in parts])
    year = Window.partitionBy("series_id", "year").orderBy("since")
    running = at_once.select("series_id", "year", "since", F.lead("since").over(year).alias("until"), *[F.sum(c).over(year).alias(c) for c in parts])
    total = F.when(F.col("odd") > 0, F.lit(float("nan"))).when(F.col("values") > 0, F.round(F.col("amount"), decimals).cast("double"))
    return running.where("rows > 0").select("series_id", "year", "since", "until", total.alias("value"))


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """Blocks of 1, 2, 4, ... places that together make up the places from ``first`` to before ``end``."""

    def at(level: int) -> Column:
        size = 1 << level
        low, high = F.ceil(first / size), F.floor(end / size)
        inside = low < high
        block = lambda n, used: F.when(inside & used, F.struct(F.lit(level).alias("level"), n.cast("long").alias("block")))
        return F.array(block(low, low % 2 == 1), block(high - 1, high % 2 == 1))

    return F.filter(F.flatten(F.array(*[at(level) for level in range(levels)])), lambda b: b.isNotNull())


def best_year_restatements(history: DataFrame) -> DataFrame:
    """(``series_id``, ``changed_at``, old and new ``year`` and ``value``): each time a load changed a
    series' best year or its total.

    A year leads only while its total stands, so a correction can hand the lead back.  The time for
    which a total stood is cut into blocks of 1, 2, 4, ... load times; the best of each block is found
    first, and the best at a load time is the best of the few blocks around it.  No task needs all
    rows of a series.
    """
    ensure_checkpoint_dir(history.sparkSession)
    totals = standing_totals(history).checkpoint()
    loads = totals.select(F.explode(F.array("since", "until")).alias("at")).where("at IS NOT NULL").distinct()
    order = loads.select("at", (F.row_number().over(Window.orderBy("at")) - 1).cast("long").alias("place"))  # one row per load
    levels = max(1, loads.count()).bit_length() + 1
    # Totals and moments become up to ``levels`` rows each, so they are dealt to tasks by that number.
    tasks = max(history.sparkSession.sparkContext.defaultParallelism, -(-totals.count() * levels // TASK_BLOCKS))
    starts, ends = (order.select(F.col("at").alias(c), F.col("place").alias(p)) for c, p in (("since", "first"), ("until", "end")))
    placed = totals.join(starts, "since").join(ends, "until", "left").withColumn("end", F.coalesce("end", F.lit(1 << (levels - 1))))
    best = F.max(F.struct("value", "year")).alias("best")
    leaders = (
        placed.repartition(tasks, "series_id", "year", "since").select("series_id", "value", "year", F.explode(_blocks(F.col("first"), F.col("end"), levels)).alias("b"))
        .groupBy("series_id", "b.level", "b.block").agg(best).repartition(tasks, "series_id", "level", "block")
    )
    # Times at which a total of the series began or ended.
    moments = placed.select("series_id", F.explode(F.array("first", "end")).alias("place")).distinct().join(order, "place")
    around = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright("place", n).alias("block")) for n in range(levels)]))
    asked = moments.repartition(tasks, "series_id", "at").select("series_id", "at", around.alias("b")).select("series_id", "at", "b.level", "b.block")
    asked = asked.repartition(tasks, "series_id", "level", "block")
    led = asked.join(leaders, ["series_id", "level", "block"], "left").groupBy("series_id", "at").agg(F.max("best").alias("new"))
    series = Window.partitionBy("series_id").orderBy("at")
    changed = led.withColumn("old", F.lag("new").over(series)).where("old IS NOT NULL AND new IS NOT NULL AND NOT (old <=> new)")
    return changed.select(
        "series_id", F.col("at").alias("changed_at"), F.col("old.year").alias("old_year"), F.col("old.value").alias("old_value"),
        F.col("new.year").alias("new_year"), F.col("new.value").alias("new_value"),
    )
