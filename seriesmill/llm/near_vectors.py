"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are projected on their leading principal directions, which never makes two
vectors lie further apart.  Sorted by the cells of a grid as wide as the search radius, they
form a sequence; intervals of it are joined recursively, and intervals whose boxes lie
further apart than the radius are skipped.  What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from seriesmill.llm.clusters import connected_components
from seriesmill.tables import read_table

COSINE = 0.95
DIRECTIONS = 8
INTERVAL_ROWS = 2048
# A vector travels to every interval near its own: more than a few intervals are made only when memory asks for it.
FEW_INTERVALS, LARGEST_INTERVAL = 12, 65536
LEAF_ROWS = 256


def _unit(vectors: pd.Series) -> np.ndarray:
    return _normed(np.stack([np.asarray(v, np.float64) for v in vectors]))


def _normed(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, width: int, directions: int = DIRECTIONS) -> np.ndarray:
    """Leading eigenvectors of the unit vectors' second moments, summed over all rows."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                unit = _unit(batch["v"])
                total += unit.T @ unit
        yield pd.DataFrame({"place": np.arange(width * width), "value": total.ravel()})

    sums = vectors.select("v").mapInPandas(moments, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    matrix = np.zeros(width * width)
    matrix[sums["place"]] = sums["value"]
    return np.linalg.eigh(matrix.reshape(width, width))[1][:, ::-1][:, :directions]


def _apart(a: np.ndarray, b: np.ndarray, radius: float) -> bool:
    gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
    return bool((gap * gap).sum() > radius * radius)


def _join(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray, least: float, radius: float, p: np.ndarray, q: np.ndarray, found: list) -> None:
    """Recursively joins rows ``p`` of interval a with rows ``q`` of interval b."""
    if _apart(low[p], high[q], radius):
        return
    if max(len(p), len(q)) > LEAF_ROWS:
        halves_p = np.array_split(p, 2) if len(p) > LEAF_ROWS else [p]
        halves_q = np.array_split(q, 2) if len(q) > LEAF_ROWS else [q]
        for x in halves_p:
            for y in halves_q:
                _join(a, b, low, high, least, radius, x, y, found)
        return
    i, j = np.nonzero(a[p] @ b[q].T >= least)
    found.append((p[i], q[j]))


def _spanning(left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect what all links connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    out = []
    for x, y in zip(left.tolist(), right.tolist()):
        a, b = top(x), top(y)
        if a != b:
            root[max(a, b)] = min(a, b)
            out.append((x, y))
    return out


def link_vectors(vectors: DataFrame, least_cosine: float = COSINE, interval_rows: int = INTERVAL_ROWS) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): ``vec_id``, ``n_links`` (other vectors
    with a cosine of at least ``least_cosine``), ``component_id`` (smallest id reachable) and ``kept``.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    nor do vectors of different widths with each other.  Equal vectors are compared once and
    counted by how many there are.  Rows with a null id come back unlinked.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite)
    copies = usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    # Components that were stored as floats travel as floats: that loses nothing and takes half the room.
    stored = "float32" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "float64"
    widths = [r[0] for r in copies.select(F.size("v")).distinct().collect()]
    parts = [_links_of_width(copies.where(F.size("v") == w), w, least_cosine, interval_rows, stored) for w in widths]
    links = spark.createDataFrame([], "id long, n long, other long")
    for part in parts:
        links = links.unionByName(part)
    links = links.checkpoint()
    counts = links.groupBy("id").agg(F.sum("n").alias("n")).where("n > 0")
    groups = connected_components(links.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    classes = (
        copies.join(counts, "id", "left").join(groups, "id", "left")
        .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = usable.join(classes, "v").select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.coalesce(finite, F.lit(False)))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def interval_count(rows: int, interval_rows: int = INTERVAL_ROWS) -> int:
    """How many intervals ``rows`` vectors are cut into."""
    return max(1, min(FEW_INTERVALS, -(-rows // interval_rows)), -(-rows // LARGEST_INTERVAL))


def _links_of_width(copies: DataFrame, width: int, least: float, interval_rows: int, stored: str = "float64") -> DataFrame:
    """(``id``, ``n`` linked rows, one ``other``) among different vectors; rows with ``n`` 0 only carry links."""
    radius = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    axes = principal_directions(copies, width)
    shown = axes.shape[1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                low = _unit(batch["v"]) @ axes
                cells = np.floor(low / radius).astype(np.int64)
                packed = [np.asarray(v, stored).tobytes() for v in batch["v"]]
                yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "packed": packed, "low": list(low), "cell": list(cells)})

    schema = "id long, copies long, packed binary, low array<double>, cell array<long>"
    intervals = interval_count(copies.count(), interval_rows)
    order = [F.col("cell")[i] for i in range(shown)]
    ordered = copies.mapInPandas(place, schema).repartitionByRange(intervals, *order, "id").withColumn("part", F.spark_partition_id()).checkpoint()

    # Boxes of the intervals; two intervals can hold a pair only if their first cells are neighbours.
    edge = lambda f: F.array(*[f(F.col("low")[i]) for i in range(shown)])
    boxes = ordered.groupBy("part").agg(
        edge(F.min).alias("least"), edge(F.max).alias("most"), F.min(F.col("cell")[0]).alias("c0"), F.max(F.col("cell")[0]).alias("c1")
    )
    here = boxes.select(F.col("part").alias("p"), F.col("least").alias("l"), F.col("most").alias("m"), F.explode(F.expr("sequence(c0 - 1, c1 + 1)")).alias("c"))
    there = boxes.select(F.col("part").alias("q"), F.col("least").alias("l2"), F.col("most").alias("m2"), F.explode(F.expr("sequence(c0, c1)")).alias("c"))
    gaps = [F.greatest(F.lit(0.0), F.col("l")[i] - F.col("m2")[i], F.col("l2")[i] - F.col("m")[i]) for i in range(shown)]
    near = here.join(there, "c").where((F.col("p") <= F.col("q")) & (sum((g * g for g in gaps), F.lit(0.0)) <= radius * radius)).select("p", "q").distinct()

    rows = ordered.select("part", "id", "copies", "packed")
    first = near.join(rows, near["p"] == rows["part"]).select("p", "q", F.lit(0).alias("side"), "id", "copies", "packed")
    second = near.where("p != q").join(rows, F.col("q") == F.col("part")).select("p", "q", F.lit(1).alias("side"), "id", "copies", "packed")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        unit = _normed(np.frombuffer(b"".join(frame["packed"]), stored).reshape(len(frame), width).astype(np.float64))
        low = unit @ axes
        order = np.lexsort(np.floor(low / radius).T[::-1])  # neighbours in the grid stand together, so that far stretches are skipped
        unit, low = unit[order], low[order]
        ids, copies, side = (frame[c].to_numpy()[order] for c in ("id", "copies", "side"))
        p, found = np.flatnonzero(side == 0), []
        same = frame["p"].iloc[0] == frame["q"].iloc[0]
        _join(unit, unit, low, low, least, radius, p, p if same else np.flatnonzero(side == 1), found)
        i = np.concatenate([x for x, _ in found] or [np.zeros(0, int)])
        j = np.concatenate([y for _, y in found] or [np.zeros(0, int)])
        i, j = i[i != j], j[i != j]
        n = np.bincount(i, copies[j], len(ids)) + (0 if same else np.bincount(j, copies[i], len(ids)))
        tree = _spanning(i, j)
        counted = np.flatnonzero(n)
        return pd.concat(
            [
                pd.DataFrame({"id": ids[counted], "n": n[counted].astype(np.int64), "other": pd.array([None] * len(counted), "Int64")}),
                pd.DataFrame({"id": [ids[x] for x, _ in tree], "n": 0, "other": pd.array([ids[y] for _, y in tree], "Int64")}),
            ]
        )

    return first.unionByName(second).groupBy("p", "q").applyInPandas(compare, "id long, n long, other long")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return link_vectors(read_table(spark, root, "embeddings"))
