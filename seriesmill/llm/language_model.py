"""Scoring documents with a Katz backoff bigram model of the corpus.

Every word has its own count and its own bigrams.  Bigram counts are Good-Turing discounted,
and what the discount frees goes to unseen successors in proportion to the word counts, so
each context sums to one.  Words not seen in training share one class.

Documents are read in batches.  A batch sends its different words, and then its different
bigrams, to parts split by hash.  A part adds up what all batches counted and answers each of
them, and the batch sums up its documents.  So no task needs a whole table, and a word or
bigram costs a part one entry a batch however often it is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm.hashing import chunks, mix, word_hashes
from seriesmill.session import run_dir
from seriesmill.tables import read_table

BATCH_CHARS = 16_000_000
PART_BYTES = 12_000_000
HOT_TIMES = 1_000_000
DISCOUNTED = 5
END = mix(np.array([0xE0D], np.uint64))[0]
START = 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_BATCH = "part long, batch long, words binary, n binary, times binary, ids binary, learned binary, sizes binary, tokens binary"
_WORDS = "part long, batch long, word_ids binary, n binary, stats array<long>"
_BIGRAMS = "part long, batch long, contexts binary, runs binary, word_ids binary, word_n binary, n binary, known binary, logs binary, hot binary, stats array<long>"
_ANSWERS = "part long, batch long, found binary, sums binary, known binary, logs binary, hot binary, stats array<long>, few array<long>, shared array<array<long>>"


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and an end mark, and where each text begins."""
    words, begins = word_hashes(texts)
    return np.insert(words, begins[1:], END), begins + np.arange(len(begins))


def _batch_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [tokens(texts[a:b]) for a, b in chunks(texts)]
    sizes = np.concatenate([np.diff(begins) for _, begins in parts])
    return np.concatenate([t for t, _ in parts]), np.concatenate([[0], np.cumsum(sizes)])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes, as many as the largest needs, after their number and size.

    Most numbers are small counts, which the shuffle's own compression leaves far larger.
    """
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(numbers.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + planes.size.to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    plain = pa.decompress(data[9:], decompressed_size=int.from_bytes(data[1:9], "little"), codec="zstd")
    planes = np.frombuffer(plain, np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view(np.uint64).ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Ascending numbers by their steps, which are smaller."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def _joined(packed) -> np.ndarray:
    return np.concatenate([unpack(x) for x in packed])


def _slices(parts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(part, first, end) of each run in ascending ``parts``."""
    cuts = np.flatnonzero(np.diff(parts.astype(np.int64), prepend=-1, append=-1))
    return ((int(parts[a]), a, b) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> _HALF) * np.uint64(parts) >> _HALF


def _batches(parts: int):
    """A row for each batch of documents, and a row for each part with the batch's words there."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = TaskContext.get().partitionId() << 32
        for frame in frames:
            texts, ids, train = frame["text"].tolist(), frame["doc_id"].to_numpy(np.int64), frame["train"].to_numpy(bool)
            for a, b in chunks(texts, BATCH_CHARS):
                found, begins = _batch_tokens(texts[a:b])
                words, places = np.unique(found, return_inverse=True)
                times, sizes = np.bincount(places), np.diff(begins)
                n = np.bincount(places, np.repeat(train[a:b], sizes))
                own = {"words": pack_sorted(words), "ids": ids[a:b].tobytes(), "learned": pack(train[a:b]), "sizes": pack(sizes), "tokens": pack(places)}
                rows = [{"part": p, "words": pack_sorted(words[i:j]), "n": pack(n[i:j]), "times": pack(times[i:j])} for p, i, j in _slices(_part(words, parts))]
                yield _frame([{"batch": name} | row for row in (own, *rows)], _BATCH)
                name += 1

    return run


def _frame(rows: list[dict], schema: str) -> pd.DataFrame:
    """Rows that leave out columns, with null there."""
    names = [column.split()[0] for column in schema.split(", ")]
    return pd.DataFrame({c: pd.Series([row.get(c) for row in rows], dtype=object) for c in names})


def _count_words(parts: int):
    """Gives each batch the numbers and training counts of its words.  Odd numbers mark words so
    frequent that their successors are spread over all parts."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        part = int(frame["part"].iloc[0])
        words = [unpack_sorted(w) for w in frame["words"]]
        _, place = np.unique(np.concatenate(words), return_inverse=True)
        n, times = (np.bincount(place, _joined(frame[c])).astype(np.int64) for c in ("n", "times"))
        number = ((np.arange(len(n)) + 1) * parts + part) * 2 + (times >= HOT_TIMES)
        cuts = np.cumsum([len(w) for w in words])[:-1]
        rows = [{"part": part, "batch": b, "word_ids": pack(number[x]), "n": pack(n[x])} for b, x in zip(frame["batch"], np.split(place, cuts))]
        rows.append({"part": part, "batch": -1 - part, "stats": [int(n.sum()), int((n > 0).sum()), int((n == 1).sum())]})
        return _frame(rows, _WORDS)

    return run


def _bigrams(own, hot: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch: its different bigrams as places of context and word, with the number of its words
    as the place of a text's start, which of them each token ends, the order that sorts them by
    part, and their parts in that order."""
    words, places, sizes = unpack_sorted(own.words), unpack(own.tokens), unpack(own.sizes).astype(np.int64)
    before = np.roll(places, 1)
    before[np.cumsum(sizes) - sizes] = len(words)
    pairs, which = np.unique((before << _HALF) | places, return_inverse=True)
    context, word = (pairs >> _HALF).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    spread = np.append(np.zeros(len(words), bool), True)
    spread[hot] = True
    key = np.append(words, np.uint64(START))[context]
    key = mix(np.where(spread[context], key * _SPREAD + words[word], key))
    part = _part(key, parts)
    order = np.argsort(part, kind="stable")
    return pairs, which, order, part[order]


def _ask_bigrams(parts: int):
    """Sends the bigrams of a batch to their parts, and keeps what its words tell of each document."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        batch = int(frame["batch"].iloc[0])
        if batch < 0:
            return _frame([{"part": batch, "batch": batch, "stats": frame["stats"].iloc[0]}], _BIGRAMS)
        own = next(frame[frame["part"].isna()].itertuples(index=False))
        answers = frame[frame["part"].notna()].sort_values("part")
        numbers, n = _joined(answers["word_ids"]), _joined(answers["n"])
        places, sizes = unpack(own.tokens).astype(np.int64), unpack(own.sizes).astype(np.int64)
        begins, hot = np.cumsum(sizes) - sizes, np.flatnonzero(numbers & np.uint64(1))
        known, logs = np.add.reduceat((n > 0)[places], begins, dtype=np.int64), np.add.reduceat(np.log10(n + 0.5)[places], begins)
        rows = [{"part": -1 - parts - batch, "known": pack(known), "logs": logs.tobytes(), "hot": pack(np.concatenate([hot, numbers[hot].astype(np.int64)]))}]
        pairs, which, order, part = _bigrams(own, hot, parts)
        learned = np.bincount(which, np.repeat(unpack(own.learned), sizes))[order]
        context, word = (pairs[order] >> _HALF).astype(np.int64), (pairs[order] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        contexts = np.append(numbers, np.uint64(START))
        for p, a, b in _slices(part):
            first = np.flatnonzero(np.diff(context[a:b], prepend=-1))
            rows.append({
                "part": p, "contexts": pack(contexts[context[a:b][first]]), "runs": pack(np.diff(first, append=b - a)),
                "word_ids": pack(numbers[word[a:b]]), "word_n": pack(n[word[a:b]]), "n": pack(learned[a:b]),
            })
        return _frame([{"batch": batch} | row for row in rows], _BIGRAMS)

    return run


def _count_bigrams(frame: pd.DataFrame) -> pd.DataFrame:
    """Answers each batch with the training count of each bigram, or its word's count where there
    is none, and for each context with its count, its successors' word counts and how many
    successors were seen once, twice and so on."""
    if frame["part"].iloc[0] < 0:
        return _frame(frame.to_dict("records"), _ANSWERS)
    runs = [unpack(x).astype(np.int64) for x in frame["runs"]]
    contexts, word_n = _joined(frame["contexts"]), _joined(frame["word_n"])
    names, context = np.unique(contexts, return_inverse=True)
    each = np.repeat(context, np.concatenate(runs))
    _, first, place = np.unique(names[each] * _SPREAD + _joined(frame["word_ids"]), return_index=True, return_inverse=True)
    n = np.bincount(place, _joined(frame["n"])).astype(np.int64)
    seen, of = n > 0, each[first]
    columns = [n, np.where(seen, word_n[first].astype(np.int64), 0), *(n == r for r in range(1, DISCOUNTED + 1))]
    sums = np.stack([np.bincount(of, c, len(names)).astype(np.int64) for c in columns])
    found = np.where(seen[place], 2 * n[place] + 1, 2 * word_n.astype(np.int64))
    ends, run_ends = np.cumsum([r.sum() for r in runs])[:-1], np.cumsum([len(r) for r in runs])[:-1]
    rows = [
        {"part": p, "batch": b, "found": pack(f), "sums": pack(sums[:, c].ravel())}
        for p, b, f, c in zip(frame["part"], frame["batch"], np.split(found, ends), np.split(context, run_ends))
    ]
    spread = np.flatnonzero(names & np.uint64(1))
    rows[0]["few"] = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
    rows[0]["shared"] = [[int(names[i]), *sums[:, i].tolist()] for i in spread]
    return _frame(rows, _ANSWERS)


class Model:
    """What all documents need: totals, discounts and the sums of contexts spread over all parts."""

    def __init__(self, total: int, types: int, singles: int, discounts: np.ndarray, shared: dict[int, list[int]]):
        self.total, self.types, self.discounts, self.shared = total, types, discounts, shared
        self.unseen = min(0.5, max(singles, 1) / (total + 1)) if total else 1.0

    def share(self, n: np.ndarray) -> np.ndarray:
        """Probability of words by their counts; those without one share a class."""
        return np.where(n > 0, n / max(self.total, 1) * (1 - self.unseen), self.unseen)

    def weights(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per context: the scale of its seen successors' counts and the weight of unseen ones."""
        count, successors, few = np.maximum(sums[0], 1), sums[1], sums[2:]
        r = np.arange(1, DISCOUNTED + 1)
        kept = count - (r * (1 - self.discounts[r])) @ few
        # A context without discounted successors still leaves one count's share to unseen ones.
        factor = np.where(kept < count * (1 - 1e-9), 1.0, count / (count + 1))
        left = 1 - successors / max(self.total, 1) * (1 - self.unseen)
        return factor / count, np.where(sums[0] > 0, (1 - factor * kept / count) / left, 1.0)

    def chances(self, found: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Probabilities of bigrams by what was found of them and the sums of their contexts."""
        scale, backoff = self.weights(sums)
        n = found // 2
        return np.where(found % 2 == 1, n * self.discounts[np.minimum(n, DISCOUNTED + 1)] * scale, backoff * self.share(n))


def _sum_documents(model, parts: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        own = next(frame[frame["ids"].notna()].itertuples(index=False))
        kept = next(frame[frame["logs"].notna()].itertuples(index=False))
        answers, known = frame[frame["found"].notna()].sort_values("part"), model.value
        hot, numbers = unpack(kept.hot).astype(np.int64).reshape(2, -1)
        pairs, which, order, part = _bigrams(own, hot, parts)
        context = (pairs[order] >> _HALF).astype(np.int64)
        first = np.flatnonzero((np.diff(context, prepend=-1) != 0) | (np.diff(part.astype(np.int64), prepend=-1) != 0))
        sums = np.concatenate([unpack(s).astype(np.int64).reshape(DISCOUNTED + 2, -1) for s in answers["sums"]], axis=1)
        start = len(unpack(own.words))
        for place, number in zip([*hot.tolist(), start], [*numbers.tolist(), START]):
            if (at := context[first] == place).any():
                sums[:, at] = np.array(known.shared[number])[:, None]
        chance = np.empty(len(pairs))
        chance[order] = known.chances(_joined(answers["found"]).astype(np.int64), np.repeat(sums, np.diff(first, append=len(context)), axis=1))
        sizes = unpack(own.sizes).astype(np.int64)
        return pd.DataFrame({
            "doc_id": np.frombuffer(own.ids, np.int64), "n_tokens": sizes, "n_known": unpack(kept.known).astype(np.int64),
            "base": np.frombuffer(kept.logs) - sizes * np.log10(known.total + 0.5 * (known.types + 1)),
            "score": np.add.reduceat(np.log10(chance)[which], np.cumsum(sizes) - sizes),
        })

    return run


def good_turing_discounts(of_count: list[int]) -> np.ndarray:
    """Discount factors of counts 0 to 5 and above, from how many bigrams were seen 1, 2, ... 6 times.

    Where the estimate leaves the range between 0 and 1, as on small corpora, an absolute
    discount takes its place.
    """
    n = [0, *of_count]
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / max(n[1], 1)
    absolute = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    out = np.ones(DISCOUNTED + 2)
    for r in range(1, DISCOUNTED + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0
        value = (ratio - top) / (1 - top) if top < 1 else 0
        out[r] = value if 0 < value < 1 else 1 - absolute / r
    return out


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Scores every text with a model learned from the rows where ``train`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end mark), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-half unigram) and ``score`` (Katz backoff),
    both log10 probabilities of the whole text.  Null texts are empty.  Rows that share an id
    are scored as parts of one document; rows with a null id are left out.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    texts = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train")
    )
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    batches = stored(texts.mapInPandas(_batches(parts), _BATCH), "batches")
    own = batches.where("part IS NULL").drop("n", "times")
    words = batches.where("part IS NOT NULL").select("part", "batch", "words", "n", "times").groupBy("part").applyInPandas(_count_words(parts), _WORDS)
    asked = words.unionByName(own, allowMissingColumns=True).groupBy("batch").applyInPandas(_ask_bigrams(parts), _BIGRAMS)
    answers = stored(asked.groupBy("part").applyInPandas(_count_bigrams, _ANSWERS), "answers")

    total, types, singles = answers.agg(*[F.coalesce(F.sum(F.col("stats")[i]), F.lit(0)) for i in range(3)]).first()
    few = answers.agg(*[F.coalesce(F.sum(F.col("few")[i]), F.lit(0)) for i in range(DISCOUNTED + 1)]).first()
    shared = answers.select(F.explode("shared").alias("s")).groupBy(F.col("s")[0]).agg(*[F.sum(F.col("s")[i]) for i in range(1, DISCOUNTED + 3)]).collect()
    model = spark.sparkContext.broadcast(Model(total, types, singles, good_turing_discounts(list(few)), {r[0]: list(r[1:]) for r in shared}))

    told = answers.where("batch >= 0").select("part", "batch", "found", "sums", "known", "logs", "hot")
    scored = told.unionByName(own.drop("learned"), allowMissingColumns=True).groupBy("batch").applyInPandas(
        _sum_documents(model, parts), "doc_id long, n_tokens long, n_known long, base double, score double"
    )
    return (
        scored.groupBy("doc_id")
        .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
    )


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that the model does not learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
