"""Fuzzy line de-duplication: one line of every group of near-equal lines stays.

Lines get MinHash signatures of their character shingles.  Lines that agree in a whole
band of the signature, and in enough of the rest, become candidates.  Candidates are verified
by exact Jaccard similarity, and verified links are joined by distributed union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seriesmill.llm.clusters import connected_components, exact_links, probably_in
from seriesmill.llm.hashing import chunks, fingerprints, mix, seeds, stretch_hashes
from seriesmill.session import ensure_checkpoint_dir
from seriesmill.tables import read_table

SHINGLE_CHARS = 8
THRESHOLD = 0.8
BANDS, BAND_ROWS = 9, 4
SKETCH, COPY = 32, 30


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of eight characters, and where those of each line begin and end; a
    shorter line is one shingle."""
    gap = "\0" * (SHINGLE_CHARS - 1)
    text = gap.join(lines) + gap
    symbols = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    lengths = np.array([len(x) for x in lines])
    starts = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]])
    places = np.arange(len(symbols) - len(gap))
    return stretch_hashes(symbols, places, places + SHINGLE_CHARS), starts, starts + np.maximum(lengths - len(gap), 1)


def char_sets(lines: list[str]) -> Iterator[np.ndarray]:
    """The set of shingles of each line, as 64-bit hashes."""
    for a, b in chunks(lines, 200_000):
        hashes, starts, ends = _shingles(lines[a:b])
        yield from (np.unique(hashes[i:j]) for i, j in zip(starts, ends))


def _same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the sixteen four-bit digits of two numbers agree."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    return 16 - np.bitwise_count(x & np.uint64(0x1111111111111111)).astype(np.int64)


def _agreeing(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """How many of the 32 digits of two sketches agree."""
    return _same(s[..., 0], t[..., 0]) + _same(s[..., 1], t[..., 1])


def _sketches(minima: np.ndarray) -> np.ndarray:
    """The last four bits of 32 minima of each line, as two numbers."""
    digits = (minima[:, :SKETCH] & np.uint64(15)) << (np.arange(SKETCH, dtype=np.uint64) % np.uint64(16) * np.uint64(4))
    return np.bitwise_or.reduce(digits.reshape(-1, 2, 16), axis=2)


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(band key, line id, sketch) of every different line.

    Lines of a batch that share a key and are almost the same as the first of them are linked to it
    here, by a key that only the two have; the first alone goes on under the shared key.  So a key
    that very many copies share arrives with few rows a batch.
    """
    functions, spread = seeds(BANDS * BAND_ROWS, 2), np.uint64(0xD6E8FEB86659FD93)
    for batch in batches:
        batch = batch.drop_duplicates("id")
        all_ids, lines, keys, ids, sketches = batch["id"].to_numpy().view(np.uint64), batch["line"].tolist(), [], [], []
        for a, b in chunks(lines, 200_000):
            minima = fingerprints(*_shingles(lines[a:b]), functions).astype(np.uint64)
            sketch = _sketches(minima)
            for band in range(BANDS):
                key = np.full(b - a, band, np.uint64)
                for j in range(BAND_ROWS):
                    key = mix(key * spread + minima[:, band * BAND_ROWS + j])
                keys.append(key)
                ids.append(all_ids[a:b])
                sketches.append(sketch)
        if not keys:
            continue
        key, line, sketch = np.concatenate(keys), np.concatenate(ids), np.concatenate(sketches)
        order = np.argsort(key, kind="stable")
        key, line, sketch = key[order], line[order], sketch[order]
        leads = np.concatenate([[True], key[1:] != key[:-1]])
        lead = np.flatnonzero(leads)[np.cumsum(leads) - 1]
        copies = ~leads & (_agreeing(sketch, sketch[lead]) >= COPY)
        own, places = np.unique(mix(line[copies] * spread + line[lead[copies]]), return_index=True)
        copy = np.flatnonzero(copies)[places]
        rows = np.concatenate([np.flatnonzero(~copies), copy, lead[copy]])
        out = {"key": np.concatenate([key[~copies], own, own]), "id": line[rows], "s": sketch[rows, 0], "t": sketch[rows, 1]}
        yield pd.DataFrame({name: column.view(np.int64) if column.flags.c_contiguous else column.astype(np.int64) for name, column in out.items()})


def _alike(ids: np.ndarray, sketches: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between lines of one key whose sketches agree in ``least`` digits.

    Lines like the first are linked to it; each other line is compared with all, so that a group of copies
    costs one comparison a member.
    """
    near = _agreeing(sketches, sketches[0]) >= least
    yield ids[near], np.full(np.count_nonzero(near), ids[0])
    for i in np.flatnonzero(~near):
        linked = ids[_agreeing(sketches, sketches[i]) >= least]
        yield linked, np.full(len(linked), ids[i])


def candidate_links(keys: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) between lines that share a band key and may be similar enough.

    Unlike lines share a key by chance, the more of them the more lines there are; linking those would
    in the end join most lines into one cluster.  The sketch of two lines at the threshold falls short of
    the number of digits asked for less than once in ten thousand times.
    """
    agree = threshold + (1 - threshold) / 16
    least = SKETCH * agree - 4.5 * (SKETCH * agree * (1 - agree)) ** 0.5

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None

        def found(rows: np.ndarray) -> pd.DataFrame:
            key, ids, sketches = rows[:, 0], rows[:, 1].view(np.int64), rows[:, 2:]
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(starts, len(key)))
            pairs = starts[sizes == 2]
            pairs = pairs[_agreeing(sketches[pairs], sketches[pairs + 1]) >= least]
            links = [(ids[pairs], ids[pairs + 1])]
            for i, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                links.extend(_alike(ids[i : i + n], sketches[i : i + n], least))
            a, b = (np.concatenate(x) for x in zip(*links))
            return pd.DataFrame({"a": a[a != b], "b": b[a != b]})

        for batch in batches:
            rows = batch[["key", "id", "s", "t"]].to_numpy().view(np.uint64)
            rest = rows if rest is None else np.concatenate([rest, rows])
            # The last key may go on in the next batch.
            last = np.searchsorted(rest[:, 0].view(np.int64), rest[-1, 0].view(np.int64)) if len(rest) else 0
            if last:
                yield found(rest[:last])
                rest = rest[last:]
        if rest is not None and len(rest):
            yield found(rest)

    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    return shared.sortWithinPartitions("key").select("key", "id", "s", "t").mapInPandas(link, "a long, b long")


def kept_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(``doc_id``, ``places``): the lines (from 0) of each document that stay; documents without any are left out.

    Lines are compared without leading and trailing blanks.  Of each group of exact and near
    copies the occurrence with the smallest document id and place is kept.  Empty lines, null
    texts and rows with a null id take no part; rows sharing an id count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    split = F.posexplode(F.split(F.col("text").cast("string"), "\n"))
    lines = (
        docs.where("doc_id IS NOT NULL").select("doc_id", split).select("doc_id", "pos", F.trim("col").alias("line"))
        .where("line != ''").withColumn("id", F.xxhash64("line"))
    )
    keys = lines.select("id", "line").mapInPandas(_bands, "key long, id long, s long, t long")
    clusters = connected_components(candidate_links(keys, threshold))
    members = (
        probably_in(lines.select("id", "line"), clusters).dropDuplicates(["id"]).join(clusters, "id").select(F.col("component").alias("cluster"), "id", F.col("line").alias("text"))
    )
    groups = connected_components(exact_links(members, char_sets, threshold))
    # Exact copies are reduced before the join, so that a very common line is one row in it.
    places = lines.groupBy("id").agg(F.min(F.struct("doc_id", "pos")).alias("place"))
    kept = places.join(groups, "id", "left").groupBy(F.coalesce("component", "id")).agg(F.min("place").alias("place"))
    return kept.groupBy("place.doc_id").agg(F.collect_list("place.pos").alias("places"))


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all columns and rows come back.

    Empty lines stay, and so do texts of rows with a null id.  A column named
    ``lines_dropped`` is added (replaced if there is one).
    """
    kept = kept_lines(docs, threshold).select(F.col("doc_id").alias("_doc"), F.col("places").alias("_places"))
    # The lines are a column of their own, or each place looked up would split the text again.
    places = F.sequence(F.lit(0), F.size("_lines") - 1)
    others = F.array_except(places, F.coalesce("_places", F.array().cast("array<int>")))
    left = F.array_join(F.transform(F.array_except(places, F.col("_gone")), lambda i: F.get("_lines", i)), "\n")
    columns = [c for c in docs.columns if c != "lines_dropped"]
    return (
        docs.join(kept, docs["doc_id"] == kept["_doc"], "left")
        .withColumn("_lines", F.when(F.col("doc_id").isNotNull(), F.split(F.col("text").cast("string"), "\n")))
        .withColumn("_gone", F.filter(others, lambda i: F.trim(F.get("_lines", i)) != ""))
        .withColumn("lines_dropped", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long"))
        .withColumn("text", F.when(F.col("lines_dropped") > 0, left).otherwise(F.col("text")))
        .select(*columns, "lines_dropped")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after line de-duplication and how many lines went."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
