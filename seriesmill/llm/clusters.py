"""Grouping of near-duplicates: distributed union-find, and exact links inside candidate clusters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.session import ensure_checkpoint_dir

CLUSTER_ROWS = 4096
SMALL_CLUSTER = 8
FILTER_BITS = 1 << 25


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(``id``, ``component``) of every id in ``links`` (``a``, ``b``); the component is its
    smallest id.

    Alternates two steps until nothing changes: each id's larger neighbours, then its smaller
    ones, are linked to the smallest id known in its neighbourhood.  Every step is a keyed
    minimum and a join, so a heavily linked id is never gathered in one task.  Null ids and
    links of an id to itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def step(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        return pairs.join(least, "a")

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = frame.where("a > b").distinct().checkpoint()
        return frame, tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, mark = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a IS NOT NULL AND b IS NOT NULL"))
    for _ in range(most_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = step(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = step(large)
        edges, now = settled(small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b"))))
        if now == mark:
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
        mark = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def probably_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose hashed ``id`` is not in ``ids``; none that is gets lost.

    A table of at most 2^25 bits (half a million rows) marks the ids present.  It is broadcast,
    so that wide rows without a partner are dropped before they are shuffled.
    """
    slot = F.pmod(F.col("id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    marks = ids.select(word.alias("_word"), F.expr(f"shiftleft(1L, cast(pmod(pmod(id, {FILTER_BITS}), 64) AS int))").alias("_bits"))
    table = marks.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    return rows.join(F.broadcast(table), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)).select(rows.columns)


def _rarest(sets: list[np.ndarray], percent: int) -> list[list]:
    """So many of each set's rarest elements that two sets sharing none of them are too different."""
    if len(sets) <= SMALL_CLUSTER:
        return [[None]] * len(sets)
    sizes = np.array([len(s) for s in sets])
    taken = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    _, elements, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((elements, counts[elements], np.repeat(np.arange(len(sets)), sizes)))
    places = np.arange(len(elements)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    picked = elements[order][places < np.repeat(taken, sizes)]
    return [x.tolist() for x in np.split(picked, np.cumsum(taken)[:-1])]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sets have in common."""
    both = np.sort(np.concatenate([a, b]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def linked_sets(sets: list[np.ndarray], threshold: float) -> list[int]:
    """For each set the first index of its component under Jaccard similarity >= threshold.
    A set is an array of different numbers.

    Walks from each newly reached set to those not reached yet, so that a group of copies
    costs one comparison a member rather than one a pair.  In larger clusters only sets that
    share one of their rarest elements are compared; no others can be similar enough.
    """
    percent = round(threshold * 100)
    rarest, holders = _rarest(sets, percent), defaultdict(list)
    for i, elements in enumerate(rarest):
        for x in elements:
            holders[x].append(i)
    root, reached = list(range(len(sets))), [False] * len(sets)
    for first in range(len(sets)):
        if reached[first]:
            continue
        reached[first], front = True, [first]
        while front:
            i = front.pop()
            here, n, compared = sets[i], len(sets[i]), set()
            for x in rarest[i]:
                holders[x] = [j for j in holders[x] if not reached[j]]
                for j in holders[x]:
                    if j in compared or reached[j]:
                        continue
                    compared.add(j)
                    m = len(sets[j])
                    if n and 100 * min(n, m) >= percent * max(n, m) and 100 * (shared := _shared(here, sets[j])) >= percent * (n + m - shared):
                        root[j], reached[j] = first, True
                        front.append(j)
    return root


def exact_links(members: DataFrame, shingles: Callable[[list[str]], Iterable[np.ndarray]], threshold: float, cluster_rows: int = CLUSTER_ROWS) -> DataFrame:
    """Verified links (``a``, ``b``) among ``members`` (``cluster``, ``id``, ``text``) of the same cluster.

    ``shingles`` gives the set of each text of a list.  The links returned connect exactly what all pairs at or above the threshold connect.  A
    cluster of more than ``cluster_rows`` different members is cut into parts, and every two
    parts are compared in a task of their own: memory stays bounded and no pair is left out.
    """
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n")).select("cluster", F.ceil(F.col("n") / cluster_rows).alias("parts"))
    own, keys = F.pmod(F.xxhash64("id"), F.col("parts")), ["cluster", "p", "q"]
    dealt = (
        members.join(sizes, "cluster")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("cluster", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "id", "text")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, sets = None, [], []

        def found() -> pd.DataFrame:
            roots = linked_sets(sets, threshold)
            return pd.DataFrame([(ids[i], ids[r]) for i, r in enumerate(roots) if i != r], columns=["a", "b"], dtype="int64")

        for batch in batches:
            out = []
            keyed = batch[[*keys, "id"]].itertuples(index=False, name=None)
            for (*k, i), elements in zip(keyed, shingles(batch["text"].tolist())):
                if k != key:
                    if len(ids) > 1:
                        out.append(found())
                    key, ids, sets = k, [], []
                ids.append(i)
                sets.append(elements)
            if out:
                yield pd.concat(out)
        if len(ids) > 1:
            yield found()

    return dealt.repartition(*keys).sortWithinPartitions(*keys, "id").mapInPandas(link, "a long, b long")
