"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers spell out the same bytes, so their tokens are matched by where they end.  Arrow
does this for a batch of texts at a time: token lists are flattened with the number of their
text, running sums within each text give the ends, and a hash join on text and end puts both
sides in one table.  Ends that both share cut a text into groups.  The batches' counts of linked
token pairs are added up by Spark; each batch then gets back the totals of its own pairs only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.byte_pairs import BytePairs, KnownPieces, read_vocabulary
from seriesmill.llm.hashing import chunks
from seriesmill.session import run_dir
from seriesmill.tables import read_table

BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 2_000_000
SPACE = "▁"
COUNTS = "n_a long, n_b long, n_groups long, n_links long"


@lru_cache(maxsize=2)
def byte_tokens(model: bytes) -> tuple[BytePairs, pa.Array]:
    """The encoder of a byte-level model and the bytes of each of its ids."""
    pairs = BytePairs.from_merges(model)
    cuts = np.append(pairs.starts, len(pairs.bytes)).astype(np.int32)
    return pairs, pa.Array.from_buffers(pa.binary(), len(pairs.sizes), [None, pa.py_buffer(cuts), pa.py_buffer(pairs.bytes)])


class Pieces:
    """A piece model that encodes equal words once, if none of its pieces goes on after a word's end."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        spelled = [bytes([int(n[1:-1], 16)]) if self.model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.tokens = pa.array(spelled, pa.binary())
        # A word with the spaces before it; a single space at the end belongs to the last word.
        self.unit = re.compile("(?s).+" if any(SPACE in n.lstrip(SPACE) for n in names) else r" +[^ ]+ \Z| +[^ ]*")
        self.known = KnownPieces(self._encode_units)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.model.encode([u[1:] for u in units], num_threads=1)  # the model puts a space before each
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64), np.cumsum(sizes) - sizes, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, which begin with a space, in one array, and where each text's ids begin."""
        return self.known.encode([self.unit.findall(t) for t in texts])


@lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> tuple[Pieces, pa.Array]:
    """The encoder of a piece model and the bytes of each of its ids."""
    pieces = Pieces(model)
    return pieces, pieces.tokens


def _lists(ids: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))


def _spells(lists: pa.ListArray, tokens: pa.Array, texts: pa.Array) -> pa.Array:
    """Whether each list's tokens together are the bytes of its text."""
    spelled = pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values))
    return pc.equal(pc.binary_join(spelled, b""), texts)


def _ends(lists: pa.ListArray, tokens: pa.Array, name: str) -> pa.Table:
    """One row per token: the ``key`` made of its text's number and the byte where it ends, and its id."""
    ids, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    total = pc.cumulative_sum(pc.binary_length(tokens).cast(pa.int64()).take(ids))
    sizes = np.concatenate([[0], np.cumsum(lists.value_lengths())])
    before = pa.array(np.concatenate([[0], total])[sizes[:-1]], pa.int64())
    end = pc.subtract(total, before.take(text))
    return pa.table({"key": pc.add(pc.shift_left(text.cast(pa.int64()), pa.scalar(32, pa.int64())), end), name: ids})


def _joined(ids: pa.ChunkedArray, closes: np.ndarray, decimals: pa.Array) -> pa.Array:
    """Comma-joined ids of each group; ``closes``: whether a group ends at a row.  Rows without an id are passed over."""
    ids = ids.combine_chunks()
    cuts = np.concatenate([[0], np.cumsum(ids.is_valid())[closes]])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), decimals.take(ids.drop_null())), ",")


def align_texts(texts: list[str], byte_model: bytes, piece_model: bytes) -> tuple[pa.Table, pa.Table]:
    """A row of counts, group hash and linked pairs for every text; and how often each pair is linked in all of them.

    The piece model puts a space before a text; the byte model gets that space too.  Texts that are
    empty or that either side spells differently have no tokens: zeros, no pairs and an empty hash.
    """
    (pairs, names_a), (pieces, names_b) = byte_tokens(byte_model), piece_tokens(piece_model)
    spaced = [" " + t for t in texts]
    a, b = _lists(*pairs.encode(spaced)), _lists(*pieces.encode(spaced))
    as_bytes = pa.array([t.encode("utf-8", "replace") for t in spaced], pa.binary())
    usable = pc.and_(pc.and_(_spells(a, names_a, as_bytes), _spells(b, names_b, as_bytes)), pc.greater(pc.binary_length(as_bytes), 1))
    places = np.flatnonzero(usable)
    a, b = a.filter(usable), b.filter(usable)

    ends = _ends(a, names_a, "a").join(_ends(b, names_b, "b"), "key", join_type="full outer", use_threads=False).sort_by("key")
    text = np.asarray(ends["key"]) >> 32
    closes = np.asarray(pc.and_(ends["a"].is_valid(), ends["b"].is_valid()))
    decimals = pa.array(list(map(str, range(max(len(names_a), len(names_b))))))
    groups = pc.binary_join_element_wise(_joined(ends["a"], closes, decimals), _joined(ends["b"], closes, decimals), "|")
    n_groups, n_links = (np.bincount(t, minlength=len(places)) for t in (text[closes], text))
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *n_groups]), pa.int32()), groups), ";")

    # Where only one side's token ends, the other side's token is the one that ends next.
    left, right = (pc.fill_null_backward(ends[c]).cast(pa.int64()) for c in ("a", "b"))
    links = pa.table({"text": text, "pair": pc.add(pc.shift_left(left, pa.scalar(32, pa.int64())), right)})
    by_text = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
    totals = by_text.group_by("pair", use_threads=False).aggregate([("count_all", "sum")])

    def wide(values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[places] = values
        return out

    hashes = np.full(len(texts), "", object)
    hashes[places] = [hashlib.sha256(x.as_buffer()).hexdigest() for x in lines]
    cuts = pa.array(np.cumsum([0, *wide(np.bincount(by_text["text"], minlength=len(places)))]), pa.int32())
    rows = {
        "n_a": wide(a.value_lengths()), "n_b": wide(b.value_lengths()), "n_groups": wide(n_groups), "n_links": wide(n_links),
        "groups_sha256": pa.array(hashes, pa.string()),
        "pairs": pa.ListArray.from_arrays(cuts, by_text["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(cuts, by_text["count_all"].combine_chunks()),
    }
    return pa.table(rows), totals.rename_columns(["pair", "n"])


def _link_sums(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Rows of a batch with ``n_best`` and ``count_sum``, from the totals of its pairs."""
    pairs, times = (texts[c].combine_chunks() for c in ("pairs", "times"))
    order = np.argsort(answers["pair"])
    at = order[np.searchsorted(np.asarray(answers["pair"])[order], np.asarray(pairs.flatten()))]
    times, text = np.asarray(times.flatten()), np.asarray(pc.list_parent_indices(pairs))
    sums = {}
    for name, weight in (("n_best", "best"), ("count_sum", "total")):
        sums[name] = np.zeros(len(texts), np.int64)
        np.add.at(sums[name], text, times * np.asarray(answers[weight]).astype(np.int64)[at])
    kept = texts.drop_columns(["batch", "pairs", "times"])
    return pa.table({**{c: kept[c] for c in kept.column_names[:-1]}, **sums, "groups_sha256": kept["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_model: bytes, piece_model: bytes) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) how its tokens in two vocabularies line up.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of links (pairs of
    overlapping tokens), ``n_best`` (links that are the corpus's most frequent for their second
    token, ties included), ``count_sum`` (how often the links' pairs are linked in the corpus) and a
    hash of the groups.  Null texts are empty; see ``align_texts`` for texts without tokens.
    Repeated rows count each time, null ids are kept, other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_model, piece_model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in chunks(texts, CHUNK_CHARS):
                rows, totals = align_texts(texts[start:end], *shared.value)
                rows = rows.add_column(0, "doc_id", batch.column(0).slice(start, end - start))
                rows = pa.concat_tables([rows, totals], promote_options="default")
                yield from rows.add_column(0, "batch", pa.array(np.full(len(rows), number))).combine_chunks().to_batches()
                number += 1

    # Rows of texts have no pair; rows of a batch's linked pairs have nothing but pair and n.
    schema = f"batch long, doc_id {kind}, {COUNTS}, groups_sha256 string, pairs array<long>, times array<long>, pair long, n long"
    folder = run_dir(spark, "alignment")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows.mapInArrow(align, schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)

    linked = stored.where("pair IS NOT NULL").select("batch", "pair", "n")
    totals = linked.groupBy("pair").agg(F.sum("n").alias("total"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = totals.groupBy(second.alias("second")).agg(F.max("total").alias("highest"))  # a row for each id of the vocabulary at most
    ranked = totals.join(F.broadcast(highest), second == F.col("second")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = linked.select(F.col("batch").alias("asking"), "pair").join(ranked, "pair").select("asking", "pair", "total", "best")
    texts = stored.where("pair IS NULL").drop("pair", "n")
    return texts.groupBy("batch").cogroup(answers.groupBy("asking")).applyInArrow(
        _link_sums, f"doc_id {kind}, {COUNTS}, n_best long, count_sum long, groups_sha256 string"
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece vocabulary line up in every document."""
    return align_tokenizers(read_table(spark, root, "documents"), read_vocabulary(BYTE_MODEL), read_vocabulary(PIECE_MODEL))
