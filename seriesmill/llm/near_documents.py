"""Near-duplicate documents by a chosen-path set similarity join.

Each document is a set of word shingles with a MinHash signature.  In every tree a
node picks one or two signature positions, and documents that agree there go down
together; nodes that are small enough are compared exhaustively.  Independent trees
repeat this until pairs at the threshold are missed with small probability.  Pairs
found on signatures only group documents into candidate clusters; the links that
count are verified on the full shingle sets inside each cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.clusters import connected_components, exact_links
from seriesmill.llm.hashing import chunks, fingerprints, mix, seeds, word_hashes
from seriesmill.session import ensure_checkpoint_dir
from seriesmill.tables import read_table

THRESHOLD = 0.8
POSITIONS = 64
TREES = 10
SMALL_NODE = 128
NODE_ROWS = 200_000
MOST_DEPTH = 8


def descend(nodes: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of the tree: (rows, child nodes) for rows standing at ``nodes``.

    A node chooses one signature position, and a second one in a quarter of cases: at a
    similarity of 0.8 a pair then keeps one common path on average however deep it goes.
    """
    rows = np.arange(len(nodes))
    first = (nodes % np.uint64(POSITIONS)).astype(np.int64)
    second = ((nodes >> np.uint64(8)) % np.uint64(POSITIONS)).astype(np.int64)
    more = rows[((nodes >> np.uint64(40)) % np.uint64(4) == 0) & (first != second)]
    rows, places = np.concatenate([rows, more]), np.concatenate([first, second[more]])
    step = minima[rows, places].astype(np.uint64) + (places.astype(np.uint64) << np.uint64(32))
    return rows, mix(nodes[rows] * np.uint64(0x9E3779B97F4A7C15) + step)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - size + 1 + i]
    return np.unique(mix(out))


def _signatures(size: int, levels: int):
    functions = seeds(POSITIONS, 9)
    roots = mix(np.arange(1, TREES + 1, dtype=np.uint64))

    def of_chunk(ids, texts) -> pd.DataFrame:
        words, begins = word_hashes(texts)
        full = np.flatnonzero(np.diff(begins))
        if not len(full):
            return pd.DataFrame({"doc_id": ids, "n_shingles": 0})
        sets = [shingle_hashes(words[begins[i] : begins[i + 1]], size) for i in full]
        ends = np.cumsum([len(s) for s in sets])
        starts = ends - [len(s) for s in sets]
        hashes = np.concatenate(sets)
        minima = fingerprints(hashes, starts, ends, functions)
        paths = []
        for root in roots:
            rows, nodes = np.arange(len(full)), np.full(len(full), root)
            for _ in range(levels):
                below, nodes = descend(nodes, minima[rows])
                rows = rows[below]
            paths.append((rows, nodes))
        rows, nodes = np.concatenate([r for r, _ in paths]), np.concatenate([n for _, n in paths]).view(np.int64)
        order = np.argsort(rows, kind="stable")
        split = np.split(nodes[order], np.cumsum(np.bincount(rows, minlength=len(full)))[:-1])
        short = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
        out = pd.DataFrame({"doc_id": ids, "n_shingles": 0, "set_id": None, "sketch": None, "paths": None}).astype({"set_id": "Int64", "sketch": object, "paths": object})
        n = np.zeros(len(ids), np.int64)
        n[full] = ends - starts
        sums = np.add.reduceat(mix(hashes + np.uint64(1)), starts).view(np.int64)
        set_id, sketch, path = np.zeros(len(ids), np.int64), np.full(len(ids), None, object), np.full(len(ids), None, object)
        set_id[full] = sums
        for k, i in enumerate(full):
            sketch[i], path[i] = short[k].tobytes(), split[k]
        return out.assign(n_shingles=n, set_id=pd.array(set_id, "Int64"), sketch=sketch, paths=path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for a, b in chunks(texts):
                yield of_chunk(ids[a:b], texts[a:b]).reindex(columns=["doc_id", "n_shingles", "set_id", "sketch", "paths"])

    return run


def _close(ids: np.ndarray, sketches: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Links that connect all rows whose sketches agree in ``least`` positions."""
    found, left = [], np.arange(len(ids))
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            here = front.pop()
            near = (sketches[left] == sketches[here]).sum(axis=1) >= least
            if near.any():
                found += [(ids[here], ids[j]) for j in left[near]]
                front += left[near].tolist()
                left = left[~near]
    return found


def _join_node(ids: np.ndarray, sketches: np.ndarray, node: int, least: int, depth: int = 0) -> list[tuple[int, int]]:
    """Compares a small node exhaustively and branches a larger one."""
    if len(ids) <= SMALL_NODE or depth == MOST_DEPTH:
        return _close(ids, sketches, least)
    rows, children = descend(np.full(len(ids), node, np.uint64), sketches)
    order = np.argsort(children, kind="stable")
    rows, children = rows[order], children[order]
    cuts = np.flatnonzero(np.diff(children)) + 1
    found = []
    for part in np.split(np.arange(len(rows)), cuts):
        if len(part) > 1:
            found += _join_node(ids[rows[part]], sketches[rows[part]], children[part[0]], least, depth + 1)
    return found


def _node_links(least: int):
    def links_of(node, ids, sketches) -> list[tuple[int, int]]:
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), POSITIONS)
        return _join_node(np.asarray(ids), matrix, np.int64(node).astype(np.uint64), least)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, sketches = None, [], []
        for batch in batches:
            out, keys = [], batch[["node", "p", "q"]].to_numpy()
            all_ids, all_sketches = batch["id"].to_numpy(), batch["sketch"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if a == b:
                    continue
                if (here := tuple(keys[a].tolist())) != key:
                    if len(ids) > 1:
                        out += links_of(key[0], ids, sketches)
                    key, ids, sketches = here, [], []
                ids.extend(all_ids[a:b])
                sketches.extend(all_sketches[a:b])
            if out:
                yield pd.DataFrame(out, columns=["a", "b"]).drop_duplicates()
        if len(ids) > 1 and (out := links_of(key[0], ids, sketches)):
            yield pd.DataFrame(out, columns=["a", "b"]).drop_duplicates()

    return run


def _candidate_links(nodes: DataFrame, least: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all rows of a node whose sketches are near.

    A node of more than ``NODE_ROWS`` rows is cut into parts by its ids, and every two parts are
    compared in a task of their own: memory stays bounded and no member is left out.
    """
    large = nodes.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > NODE_ROWS)
    parts = large.select("node", F.ceil(2 * F.col("n") / NODE_ROWS).alias("parts"))
    dealt = (
        nodes.join(F.broadcast(parts), "node", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("node", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "id", "sketch")
    )
    keys = ["node", "p", "q"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_node_links(least), "a long, b long")


def word_sets(size: int):
    """Gives the full shingle set of each text: runs of ``size`` blank-separated words, A-Z lower-cased, as 64-bit hashes."""

    def sets(texts: list[str]) -> Iterator[np.ndarray]:
        for a, b in chunks(texts):
            words, begins = word_hashes(texts[a:b])
            for i, j in zip(begins[:-1], begins[1:]):
                yield shingle_hashes(words[i:j], size) if i < j else words[:0]

    return sets


def group_near_documents(docs: DataFrame, shingle_words: int = 5, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links of Jaccard similarity >= ``threshold``.

    Null texts and texts without words have no shingles, are linked with nothing and are their
    own component; so are rows with a null id.  Texts with equal shingle sets are joined first
    and compared once.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    schema = "doc_id long, n_shingles long, set_id long, sketch binary, paths array<long>"
    # The deeper the trees start, the smaller their first nodes: one more level for ten times the documents.
    levels = max(2, len(str(known.count())) - 4)
    signed = known.mapInPandas(_signatures(shingle_words, levels), schema).checkpoint()
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    unique = signed.join(sets.select("id"), F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"])

    nodes = unique.select(F.explode("paths").alias("node"), F.col("doc_id").alias("id"), "sketch")
    deviation = (threshold * (1 - threshold) / POSITIONS) ** 0.5
    clusters = connected_components(_candidate_links(nodes, int(POSITIONS * (threshold - 3 * deviation))))
    members = known.join(clusters, F.col("doc_id") == F.col("id")).dropDuplicates(["id"]).select(F.col("component").alias("cluster"), "id", "text")
    components = connected_components(exact_links(members, word_sets(shingle_words), threshold))

    grouped = sets.join(components, "id", "left").select(F.col("set_id").alias("_set"), F.coalesce("component", "id").alias("component"))
    found = signed.join(grouped, (F.col("set_id") == F.col("_set")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.unionByName(texts.where("doc_id IS NULL").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def drop_near_documents(docs: DataFrame, shingle_words: int = 5, threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs``, without documents whose group has a smaller id; null ids stay."""
    gone = group_near_documents(docs, shingle_words, threshold).where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents on two-word shingles; one document a group is kept."""
    found = group_near_documents(read_table(spark, root, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
