"""Chat formatting: conversations as training windows under a token budget.

Turn boundaries come from prefix sums of turn tokens.  The running sum is cut into
cells; turns inside one cell form a window, and a turn that crosses a cell border is
a window of its own, so no window needs to know how earlier ones were filled.  Every
window opens with the conversation's system turn, repeats a limited number of tokens
of the turns before it, and marks for the loss only assistant turns that are new.
Texts are never cut: a turn longer than the budget makes a longer window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: First characters of control strings of common chat templates, followed by their rest.
CONTROL = r"([<\[])(?=\||/?s>|</?SYS>>|/?INST\])"
TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
TURN_OVERHEAD = 4
SECTION_TURNS = 256


def escape(text: Column) -> Column:
    """Break up control strings so that no text can open or close a turn; reversible."""
    return F.regexp_replace(F.replace(text, F.lit("~"), F.lit("~0")), CONTROL, "$1~1")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])~1", "$1"), F.lit("~0"), F.lit("~"))


def _placed(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns in order with their place and running token sums, and the opening system texts.

    Sums run within sections of a conversation and over the section totals, so that a
    conversation holding a large share of all turns is spread over many tasks.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select(
        F.col("conv_id").alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        role.alias("role"),
        text.alias("text"),
    ).withColumn("section", F.floor(F.col("turn") / SECTION_TURNS))
    tokens = F.when(F.col("system"), 0).otherwise(F.regexp_count("text", F.lit(TOKEN)) + TURN_OVERHEAD).cast("long")
    firsts = rows.groupBy("conv").agg(F.min(F.struct("turn", "role", "text")).alias("f"))
    systems = firsts.where("f.role = 'system'").select(
        F.col("conv").alias("_conv"), F.col("f.turn").alias("_turn"), F.col("f.text").alias("system_text")
    )
    opening = systems.select("_conv", "_turn", (F.regexp_count("system_text", F.lit(TOKEN)) + TURN_OVERHEAD).alias("system_tokens"))
    marked = rows.join(opening, F.col("conv").eqNullSafe(F.col("_conv")), "left").withColumn("_turn", F.coalesce("_turn", F.lit(-(1 << 63) + 1)))

    here = Window.partitionBy("conv", "section").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = (F.col("turn") == F.col("_turn")) & (F.col("role") == "system")
    once = F.sum(first.cast("int")).over(here) == 1
    counted = marked.withColumn("system", first & once).withColumn("tokens", tokens)
    summed = counted.withColumn("place", F.count("*").over(here)).withColumn("upto", F.sum("tokens").over(here))
    before = Window.partitionBy("conv").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy("conv", "section")
        .agg(F.count("*").alias("n"), F.sum("tokens").alias("t"))
        .select(
            F.col("conv").alias("_c"),
            F.col("section").alias("_s"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
            F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t0"),
        )
    )
    placed = summed.join(offsets, F.col("conv").eqNullSafe(F.col("_c")) & (F.col("section") == F.col("_s")))
    return (
        placed.select(
            "conv", "role", "text", "system", F.coalesce("system_tokens", F.lit(0)).alias("system_tokens"),
            (F.col("place") + F.col("n0")).alias("place"), (F.col("upto") + F.col("t0")).alias("upto"),
            (F.col("upto") + F.col("t0") - F.col("tokens")).alias("start"),
        ),
        systems.select("_conv", "system_text"),
    )


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Training windows of conversations given as rows (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (ascending within the conversation), ``text``, ``loss``
    (1-based ``start`` and ``length`` in code points of each new assistant text) and
    ``repeated`` (how many leading turns the window repeats).  Turns are ordered by ``turn``
    (null first), then role and text; repeated rows stay.  Null roles and texts are empty, and
    turns with a null ``conv_id`` form one conversation.  Other columns are ignored.
    """
    placed, systems = _placed(turns)
    room = F.greatest(F.lit(budget // 4), budget - history - F.col("system_tokens"))
    first_cell = F.floor(F.col("start") / room)
    last_cell = F.floor(F.greatest(F.col("upto") - 1, F.col("start")) / room)
    dealt = placed.withColumn("window", 2 * first_cell + (first_cell != last_cell).cast("int"))

    ends = dealt.groupBy("conv", "window").agg(F.max("upto").alias("end"))
    following = Window.partitionBy("conv").orderBy("window")
    ends = ends.select(F.col("conv").alias("_c"), F.col("window").alias("_w"), "end", F.lead("window").over(following).alias("next"))
    told = dealt.join(ends, F.col("conv").eqNullSafe(F.col("_c")) & (F.col("window") == F.col("_w")))
    again = F.col("next").isNotNull() & ~F.col("system") & (F.col("end") - F.col("start") <= history)
    to = F.filter(F.array(F.struct(F.col("window").alias("w"), F.lit(False).alias("again")), F.when(again, F.struct(F.col("next").alias("w"), F.lit(True).alias("again")))), lambda x: x.isNotNull())
    turn = F.struct("place", F.col("to.again").alias("again"), "role", "text", "system")
    windows = (
        told.withColumn("to", F.explode(to))
        .groupBy("conv", F.col("to.w").alias("window"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .join(systems, F.col("conv").eqNullSafe(F.col("_conv")), "left")
    )
    opening = F.struct(F.lit(0).cast("long").alias("place"), F.lit(True).alias("again"), F.lit("system").alias("role"), F.col("system_text").alias("text"), F.lit(True).alias("system"))
    has_own = F.exists("turns", lambda t: t["system"])
    full = F.when(F.col("system_text").isNull() | has_own, F.col("turns")).otherwise(F.concat(F.array(opening), F.col("turns")))
    shown = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit("\n"), F.lit("~n")), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (~t["again"] & (t["role"] == "assistant")).alias("target"),
        ),
    )
    width = lambda s: F.char_length(s["head"]) + F.char_length(s["body"]) + len(CLOSE)
    spans = F.transform(
        "shown",
        lambda s, i: F.struct(
            (F.aggregate(F.slice("shown", F.lit(1), i), F.lit(1), lambda n, x: n + width(x)) + F.char_length(s["head"])).alias("start"),
            F.char_length(s["body"]).alias("length"),
            s["target"].alias("target"),
        ),
    )
    return (
        windows.withColumn("turns", full)
        .withColumn("shown", shown)
        .select(
            F.col("conv").alias("conv_id"),
            "window",
            F.array_join(F.transform("shown", lambda s: F.concat(s["head"], s["body"], F.lit(CLOSE))), "").alias("text"),
            F.transform(F.filter(spans, lambda s: s["target"]), lambda s: F.struct(s["start"], s["length"])).alias("loss"),
            F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
        )
    )


def read_turns(text: Column, repeated: Column) -> Column:
    """The new turns of a formatted window as an array of (``role``, ``text``)."""
    parts = F.split(text, r"<\|im_end\|>\n")
    parsed = F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.replace(F.substring_index(p.substr(F.lit(len(OPEN) + 1), F.char_length(p)), "\n", 1), F.lit("~n"), F.lit("\n"))).alias("role"),
            unescape(F.regexp_extract(p, r"(?s)\A[^\n]*\n(.*)\z", 1)).alias("text"),
        ),
    )
    return F.slice(parsed, repeated + 1, F.greatest(F.size(parts) - 1 - repeated, F.lit(0)))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, both
    recovered from the formatted windows alone."""
    turns = F.transform(read_turns(F.col("text"), F.col("repeated")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    targets = F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"], s["length"])))
    part = F.struct("window", F.array_join(turns, "").alias("turns"), F.array_join(targets, "").alias("loss"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return (
        windows.withColumn("part", part)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list("part")).alias("parts"),
            F.sum(F.size(turns)).cast("long").alias("n_turns"),
            F.sum(F.char_length("text")).cast("long").alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            F.sha2(joined("turns"), 256).alias("turns_sha256"),
            F.char_length(joined("loss")).cast("long").alias("loss_chars"),
            F.sha2(joined("loss"), 256).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )
