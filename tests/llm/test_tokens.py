"""Token ids against the tokenizer libraries, exact round trips, and alignment against a plain version."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from seriesmill.llm import alignment, byte_pairs

# Made-up texts: long pieces, runs, other scripts, control strings and white space of all kinds.
ODD_TEXTS = [
    "", " ", "don't  stop\n\n we'll  ", "a" * 5000, "ab" * 700 + "abc" * 300, " " * 900 + "x", "=-" * 500, "日本語のテキスト" * 90,
    "".join(random.Random(2).choices("abcdeth", k=3000)), "\U0001f600" * 40, "</s><|endoftext|> x", "a　b ▁c", "\x00 ﬁn", "tab\t x ",
]


@pytest.fixture(scope="module")
def documents(spark, odd_documents):
    rows = [(1000 + i, t, "x", 1, 2) for i, t in enumerate(ODD_TEXTS)]
    return odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema)).repartition(5)


def test_ids_equal_the_library_and_decode_to_the_text(documents):
    vocabulary = byte_pairs.read_vocabulary(byte_pairs.VOCABULARY)
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, vocabulary.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(documents, vocabulary), vocabulary).collect()
    texts = [(r.doc_id, r.text or "") for r in documents.collect()]
    assert Counter((r.doc_id, bytes(r.decoded)) for r in rows) == Counter((i, t.encode()) for i, t in texts)
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == Counter((i, tuple(library.encode_ordinary(t))) for i, t in texts)
    assert all(bytes(r.packed) == np.array(r.ids, "<u4").tobytes() for r in rows)


def test_ids_by_merges_equal_the_library():
    model = byte_pairs.read_vocabulary(alignment.BYTE_MODEL)
    library = Tokenizer.from_str(model.decode())
    library.encode_special_tokens = True
    ids, cuts = byte_pairs.BytePairs.from_merges(model).encode(ODD_TEXTS)
    assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [library.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS]


def test_unknown_ids_decode_to_nothing(spark):
    vocabulary = byte_pairs.read_vocabulary(byte_pairs.VOCABULARY)
    rows = spark.createDataFrame([(1, [-5, None, 10_000_000]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in byte_pairs.decode_ids(rows, vocabulary).collect()] == [b""] * 3
    assert byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def plain_links(text: str, library: Tokenizer, pieces: sentencepiece.SentencePieceProcessor, byte_names: list) -> tuple[int, int, str, list]:
    """Tokens of both sides, hash of the groups, and the linked pairs, byte by byte."""
    whole = (" " + text).encode()
    a = [(i, byte_names[i]) for i in library.encode(" " + text, add_special_tokens=False).ids]
    name = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, name(i)) for i in pieces.encode(text)]
    if not text or b"".join(n for _, n in a) != whole or b"".join(n for _, n in b) != whole:
        return 0, 0, "", []
    owners = [[n for n, (_, name) in enumerate(side) for _ in name] for side in (a, b)]
    links = list(dict.fromkeys(zip(*owners)))
    groups, left, right = [], [], []
    for at, (x, y) in enumerate(zip(*owners)):
        left += [str(a[x][0])] if at == 0 or owners[0][at - 1] != x else []
        right += [str(b[y][0])] if at == 0 or owners[1][at - 1] != y else []
        if at + 1 == len(whole) or owners[0][at + 1] != x and owners[1][at + 1] != y:
            groups.append(",".join(left) + "|" + ",".join(right))
            left, right = [], []
    return len(a), len(b), hashlib.sha256(";".join(groups).encode()).hexdigest(), [(a[x][0], b[y][0]) for x, y in links]


def test_alignment_equals_the_plain_version(documents):
    models = byte_pairs.read_vocabulary(alignment.BYTE_MODEL), byte_pairs.read_vocabulary(alignment.PIECE_MODEL)
    library, pieces = Tokenizer.from_str(models[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    library.encode_special_tokens = True
    names = alignment.byte_tokens(models[0])[1].to_pylist()
    plain = [(r.doc_id, plain_links(r.text or "", library, pieces, names)) for r in documents.collect()]
    count = Counter(pair for _, (*_, links) in plain for pair in links)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    want = Counter(
        (i, n_a, n_b, len(links), sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links), groups)
        for i, (n_a, n_b, groups, links) in plain
    )
    got = alignment.align_tokenizers(documents, *models)
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got.collect()) == want
    assert all(r.n_groups == r.n_a + r.n_b - r.n_links for r in got.collect())
    assert alignment.align_tokenizers(documents.where("false"), *models).count() == 0
    assert alignment.align_tokenizers(documents.where("text = ''"), *models).collect()[0].n_links == 0


def test_reports_cover_every_document(spark, sf0001):
    count = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert byte_pairs.document_tokens(spark, sf0001).where("length(ids_sha256) = 64 AND length(decoded_sha256) = 64").count() == count
    assert alignment.document_alignment(spark, sf0001).where("n_links >= n_groups").count() == count
