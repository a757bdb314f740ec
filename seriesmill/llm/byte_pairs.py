"""Byte-pair encoding of texts, many pieces at a time, and decoding.

A text is cut into pieces by a pattern; equal pieces of a batch are encoded once.  Pieces of
similar length form the rows of a padded matrix of token ids.  In every round each row merges
its leftmost pair of lowest rank, so a row loses one id a round and the matrix stays even;
rows without a known pair leave it.  Pairs are looked up in a hash table made from the vocabulary.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.hashing import chunks, mix
from seriesmill.tables import read_table

# The split pattern that belongs to the byte-level vocabularies.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.int64(1 << 40)
LONGEST_ROW = 256
CHUNK_CHARS = 1_000_000
CHUNK_IDS = 250_000
REMEMBERED = 400_000


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of all stretches, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class KnownPieces:
    """Remembers the ids of pieces met before, up to about ``REMEMBERED`` of them."""

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """``encode_new``: all ids of new pieces in one array, where each piece's ids start and how many they are."""
        self.encode_new = encode_new
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.ids, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of pieces, in one array, and where each text's ids begin
        (one more entry than texts)."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        known = len(self.numbers)
        pieces = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        ids, starts, sizes = self.encode_new(list(islice(self.numbers, known, None)))
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])
        ends = np.concatenate([[0], np.cumsum(self.sizes[pieces])])
        return self.ids[ragged(self.starts[pieces], self.sizes[pieces])], ends[np.cumsum([0, *map(len, texts)])]


class Tokens:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: dict[bytes, int]) -> None:
        self.sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, i in tokens.items():
            self.sizes[i] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(sorted(tokens, key=tokens.get)), np.uint8)

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all id lists in one array, and where each list's bytes begin.  Ids without a token give none."""
        known = np.where((ids >= 0) & (ids < len(self.sizes)), ids, 0)
        sizes = np.where(known == ids, self.sizes[known], 0)
        return self.bytes[ragged(self.starts[known], sizes)], np.concatenate([[0], np.cumsum(sizes)])[cuts]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and their ids from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if rank}


class BytePairs(Tokens):
    """A byte-pair vocabulary: also which pairs merge into which token."""

    def __init__(self, tokens: dict[bytes, int], pairs: np.ndarray, merged: np.ndarray, whole: bool) -> None:
        """``pairs``: rows of left id, right id and rank; ``merged``: the token of each rank;
        ``whole``: pieces that are tokens themselves are not built from pairs."""
        self.whole = tokens if whole else {}
        self.merged = merged
        self.of_byte = np.array([tokens[bytes([b])] for b in range(256)])
        super().__init__(tokens)
        self._index(pairs[:, 0] << 32 | pairs[:, 1], pairs[:, 2])
        self.known = KnownPieces(self.encode_pieces)

    @classmethod
    @lru_cache(maxsize=4)
    def from_ranks(cls, data: bytes) -> BytePairs:
        """From the lines of ``read_ranks``.  Two tokens merge if together they are a token."""
        tokens = read_ranks(data)
        pairs = [
            (tokens[t[:i]], tokens[t[i:]], rank)
            for t, rank in tokens.items() for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens
        ]
        return cls(tokens, np.array(pairs, np.int64).reshape(-1, 3), np.arange(max(tokens.values()) + 1), True)

    @classmethod
    @lru_cache(maxsize=4)
    def from_merges(cls, data: bytes) -> BytePairs:
        """From a JSON model whose tokens are written in visible characters and whose merges are listed by rank."""
        model = json.loads(data)["model"]
        visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        others = [b for b in range(256) if b not in set(visible)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
        names = model["vocab"]
        tokens = {bytes(byte_of[c] for c in name): i for name, i in names.items() if all(c in byte_of for c in name)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = [(names[a], names[b], rank) for rank, (a, b) in enumerate(merges)]
        return cls(tokens, np.array(pairs, np.int64).reshape(-1, 3), np.array([names[a + b] for a, b in merges]), False)

    def _index(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        size = 1 << (4 * len(keys) + 1).bit_length()
        self.keys, self.ranks = np.full(size, -1), np.full(size, NO_PAIR)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            done = self.keys[slots] == keys
            self.ranks[slots[done]] = ranks[done]
            keys, ranks, slots = keys[~done], ranks[~done], (slots[~done] + 1) & (size - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; ``NO_PAIR`` where it does not merge.  Padding is -1."""
        keys = left << 32 | right
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, their ids padded by -1) of a matrix of ids, in the order in which rows end."""
        rows = np.arange(len(ids))
        ranks = self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            lowest = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            ended = lowest == NO_PAIR
            if ended.any():
                yield rows[ended], ids[ended]
                rows, ids, ranks, best, lowest = rows[~ended], ids[~ended], ranks[~ended], best[~ended], lowest[~ended]
                if not len(rows):
                    return
            row, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[row, best] = self.merged[lowest]
            ids = ids[np.arange(width + 1) != best[:, None] + 1].reshape(len(rows), width)
            ranks = ranks[np.arange(width) != best[:, None]].reshape(len(rows), width - 1)
            left, right = np.flatnonzero(best > 0), np.flatnonzero(best < width - 1)
            ranks[left, best[left] - 1] = self.rank(ids[left, best[left] - 1], ids[left, best[left]])
            ranks[right, best[right]] = self.rank(ids[right, best[right]], ids[right, best[right] + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Ids of one long piece.  A round merges the lowest pair wherever it stands, from the left,
        up to the first place where the new token forms a lower pair, which has to come first."""
        while len(ids) > 1:
            ranks = self.rank(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == NO_PAIR:
                break
            token = self.merged[lowest]
            at = np.flatnonzero(ranks == lowest)
            begins = np.diff(at, prepend=-2) > 1
            at = at[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
            padded = np.concatenate([[-1], ids, [-1]])
            before = np.where(np.diff(at, prepend=-3) == 2, token, padded[at])
            new = np.full(len(at), token)
            lower = np.flatnonzero(np.minimum(self.rank(before, new), self.rank(new, padded[at + 3])) < lowest)
            at = at[: lower[0] + 1] if len(lower) else at
            ids = ids.copy()
            ids[at] = token
            ids = np.delete(ids, at + 1)
        return ids

    def encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the pieces in one array, and where each piece's ids start and how many they are."""
        pieces = [t.encode("utf-8", "replace") for t in texts]
        known = np.array([self.whole.get(p, -1) for p in pieces], np.int64)
        lengths = np.array([len(p) for p in pieces], np.int64)
        offsets = np.cumsum(lengths) - lengths
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        starts, sizes, out, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), [], 0

        def put(places: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
            nonlocal total
            starts[places], sizes[places] = total + np.cumsum(counts) - counts, counts
            out.append(ids)
            total += len(ids)

        put(np.flatnonzero(known >= 0), np.ones((known >= 0).sum(), np.int64), known[known >= 0])
        width, least = 4, 0
        while width <= LONGEST_ROW:
            places = np.flatnonzero((known < 0) & (lengths > least) & (lengths <= width))
            if len(places):
                inside = np.arange(width) < lengths[places, None]
                matrix = np.where(inside, symbols[np.where(inside, offsets[places, None] + np.arange(width), 0)], -1)
                for rows, ids in self._merge_rows(matrix):
                    put(places[rows], (ids >= 0).sum(axis=1), ids[ids >= 0])
            width, least = width * 2, width
        for i in np.flatnonzero((known < 0) & (lengths > least)):
            ids = self._merge_long(symbols[offsets[i] : offsets[i] + lengths[i]])
            put(np.array([i]), np.array([len(ids)]), ids)
        return np.concatenate(out), starts, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin (one more entry than texts)."""
        return self.known.encode([PATTERN.findall(t) for t in texts])


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(``doc_id``, ``ids`` array<int>) of every row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the content of a file of ranks.  Null and empty texts have no ids; texts of any
    length are encoded whole; repeated rows and null ids come back as they are.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs.from_ranks(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in chunks(texts, CHUNK_CHARS):
                ids, cuts = pairs.encode(texts[start:end])
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the bytes the ids stand for, and ``packed``,
    the ids as little-endian unsigned 32-bit integers.

    Null lists and ids that are null or not in the vocabulary give no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(read_ranks(shared.value))
        for batch in batches:
            sizes = batch.column(1).value_lengths().fill_null(0).to_pylist()
            for start, end in chunks(list(map(range, sizes)), CHUNK_IDS):
                part = batch.slice(start, end - start)
                ids = part.column(1).flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                cuts = np.cumsum([0, *sizes[start:end]])
                packed = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8)
                columns = [*part.columns, binary(*tokens.decode(ids, cuts)), binary(packed, 4 * cuts)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded", "packed"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary, packed binary")


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of its tokens and hashes of the ids and of the bytes they decode to."""
    vocabulary = read_vocabulary(VOCABULARY)
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
