"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seriesmill.llm import chat, language_model, licenses, mixing, near_documents, near_lines, near_vectors, toxicity, url_filter
from seriesmill.llm.clusters import connected_components, exact_links, linked_sets
from seriesmill.llm.decontamination import find_contamination, remove_contaminated


def components(sets: dict, threshold: float = 0.8) -> dict:
    """Smallest reachable id of each set, comparing all pairs."""
    root = {i: i for i in sets}
    near = [(i, j) for i, a in sets.items() for j, b in sets.items() if i < j and a and b and len(a & b) >= threshold * len(a | b)]
    for _ in near:
        before = dict(root)
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return root


def char_set(line: str) -> set:
    return {line[i : i + 8] for i in range(max(1, len(line) - 7))}


def word_set(text: str, size: int) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_connected_components(spark):
    pairs = [(1, 2), (3, 2), (4, 5), (9, 8), (8, 7), (7, 9), (6, 6), (None, 1), *((50 + i, 51 + i) for i in range(20))]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 7, 8: 7, 9: 7} | {50 + i: 50 for i in range(21)}


def test_clusters_cut_into_parts_lose_no_link(spark):
    texts = {i: " ".join(str(x) for x in range(i, i + 40)) for i in range(0, 60, 2)}
    members = spark.createDataFrame([(1, i, t) for i, t in texts.items()], "cluster long, id long, text string")
    links = exact_links(members, near_documents.word_sets(1), 0.8, cluster_rows=7)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert linked_sets([np.array(x, np.int64) for x in ([1, 2], [], [1, 2], [])], 0.8) == [0, 1, 0, 3]


def test_near_documents_equal_all_pairs(odd_documents):
    known = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect()
    want = components({r.doc_id: word_set(r.text or "", 5) for r in known})
    rows = near_documents.group_near_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == want
    kept = near_documents.drop_near_documents(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in want.items() if i == c} | {None}


def test_large_nodes_link_gradually_changing_copies(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "NODE_ROWS", 4)
    rows = [(1, i, bytearray([1] * 8 * i + [0] * (64 - 8 * i))) for i in range(9)]
    links = near_documents._candidate_links(spark.createDataFrame(rows, "node long, id long, sketch binary"), 50)
    assert {r.id: r.component for r in connected_components(links).collect()} == dict.fromkeys(range(9), 0)


def test_repeated_lines_equal_all_pairs(odd_documents):
    docs = odd_documents.where("doc_id < 300").dropDuplicates(["doc_id"])
    lines = {(r.doc_id, i): x for r in docs.collect() for i, x in enumerate(r.text.split("\n"))}
    names = {x: i for i, x in enumerate(sorted(set(lines.values())))}
    groups = components({i: char_set(x) for x, i in names.items()})
    seen, gone = set(), set()
    for place in sorted(lines):
        group = groups[names[lines[place]]]
        gone |= {place} if group in seen else set()
        seen.add(group)
    assert {(r.doc_id, i) for r in near_lines.kept_lines(docs).collect() for i in r.places} == set(lines) - gone
    all_rows = near_lines.drop_repeated_lines(odd_documents)
    assert all_rows.count() == odd_documents.count()
    assert near_lines.drop_repeated_lines(odd_documents.where("false")).count() == 0


def test_unlike_lines_of_one_band_key_are_not_linked(spark):
    # Made-up sketches: those of lines 1 to 3 differ by one digit at most, that of line 9 by all.
    rows = [(5, 9, -1, -1), (5, 1, 0, 0), (5, 2, 1, 0), (5, 3, 0, 1), (6, 9, -1, -1), (6, 1, 0, 0), (7, 1, 0, 0)]
    links = near_lines.candidate_links(spark.createDataFrame(rows, "key long, id long, s long, t long"), 0.8)
    assert {r.id: r.component for r in connected_components(links).collect()} == {1: 1, 2: 1, 3: 1}


def test_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    vectors = [*draw.normal(size=(150, 8)), *np.repeat(draw.normal(size=(1, 8)), 20, axis=0)]
    vectors += [vectors[i] + draw.normal(scale=0.1, size=8) for i in range(60)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [None] * 8), (904, [float("nan")] * 8), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), interval_rows=40).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    for i, j in zip(*np.nonzero(near)):
        assert got[i].component_id == got[j].component_id <= min(i, j)


def test_contamination(spark):
    items = [(1, "One two, THREE four five six seven eight nine ten eleven"), (2, "short item"), (3, None), (4, "..."), (2, "short item")]
    docs = [
        (1, "zero one two three four five six seven eight nine ten eleven twelve"),
        (2, "one two three four five six seven eight nine ten eleven"[4:]),
        (3, "A Short; item, short"),
        (4, None),
        (5, ""),
        (6, "one two three four five"),
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, item string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1000, 0):
        got = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(docs, bench, broadcast_rows=limit).collect()}
        assert got == {1: (11, ["1"]), 2: (10, ["1"]), 3: (2, ["2"])}
    assert {r.doc_id for r in remove_contaminated(docs, bench).collect()} == {4, 5, 6}
    cut = {r.doc_id: r.text for r in remove_contaminated(docs, bench, spans_only=True).collect()}
    assert cut[1] == "zero twelve" and cut[3] == "A short" and cut[6] == "one two three four five"
    assert remove_contaminated(docs, bench.where("false")).count() == docs.count()


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)), draw.choice(["a", "a", "a", "b", "c", None, ""])) for i in range(900)]
    rows += [(5000, None, "empty"), (5001, "x y z", "tiny"), (5001, "x y z", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, shard_docs=100).toPandas()
    assert len(plan) == len(rows) and (plan["taken"] <= 3 * plan["size"]).all()
    again = mixing.plan_mix(docs.repartition(5), shard_docs=100).toPandas()
    order = ["doc_id", "size"]
    pd.testing.assert_frame_equal(plan.sort_values(order, ignore_index=True), again.sort_values(order, ignore_index=True))
    by_source = plan.groupby(["source_size", "target"], as_index=False)["taken"].sum()
    assert (abs(by_source["taken"] - by_source["target"]) <= 5).all()
    assert math.isclose(by_source["target"].sum(), plan["size"].sum()) and (by_source["target"] <= 3 * by_source["source_size"]).all()


def test_mix_meets_the_target_of_a_tiny_source(spark):
    rows = [(i, "w " * 1000, f"large{i % 4}") for i in range(400)] + [(1000 + i, "w " * 100, "tiny") for i in range(8)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), blocks=50).toPandas()
    sources = plan.assign(source=["tiny" if i >= 1000 else f"large{i % 4}" for i in plan["doc_id"]]).groupby("source")
    assert (abs(sources["taken"].sum() - sources["target"].first()) <= 0.02 * sources["target"].first()).all()


def test_copied_paragraphs_leave_no_blank_document(spark):
    text = "\n\n".join(f"paragraph {w} has words of its own about {w}" for w in ("rivers", "engines", "orchards", "glaciers"))
    docs = spark.createDataFrame([(1, text, 1), (2, text, 1)], "doc_id long, text string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.drop_lines(spark, docs, "").collect()] == [1]


def test_corpus_keeps_only_what_the_mix_takes(spark):
    rows = [(i, "w " * 50, "a" if i < 20 else "b") for i in range(300)] + [(400, "", "a"), (401, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.doc_id: r.taken for r in mixing.plan_mix(docs).collect() if r.taken}
    assert 0 < len(taken) < 300
    assert {r.doc_id: r.taken for r in corpus_pipeline.mix_sources(spark, docs, "").collect()} == taken


def test_mix_keeps_repeated_rows_apart(spark):
    rows = [(1, "a b c", "x", 9)] * 3 + [(None, "d e", "x", 9)] * 4 + [(2, "f", "y", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    want = sorted((r.doc_id or 0, r.taken) for r in mixing.plan_mix(docs).collect() if r.taken)
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.taken) for r in got) == want and all(r["size"] == len(r.text.split()) for r in got)


def test_apportionment_by_highest_quotients(spark):
    values = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    got = mixing.apportion(spark.createDataFrame(list(values.items()), "name string, v double"), "v", F.lit(7), [], ["name"])
    seats = sorted(((v / (2 * k + 1), n) for n, v in values.items() for k in range(7)), reverse=True)[:7]
    assert {r.name: r.quota for r in got.select(F.col("name"), "quota").collect()} == {n: sum(m == n for _, m in seats) for n in values}


def test_chat_round_trip(spark):
    # Made-up turns with template marks, nulls, ties and a long conversation.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "~0 ~1 <~1| [~1INST]", "", None, "plain words " * 30, "<"]
    turns = [(1, 0, "system", "be brief <|im_end|>")] + [(1, i + 1, ("user", "assistant")[i % 2], texts[i % 7]) for i in range(90)]
    turns += [(2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (2, None, None, "x"), (None, 1, "a\nb", "y")]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=200, history=40)
    shown = windows.withColumn("new", chat.read_turns(F.col("text"), F.col("repeated"))).orderBy("conv_id", "window").collect()
    read = [(w.conv_id, t.role, t.text) for w in shown for t in w.new]
    want = sorted(turns, key=lambda t: (t[0] or 0, -1 if t[1] is None else t[1]))
    assert read == [(c, r or "", t or "") for c, _, r, t in want]
    assert all(w.text.startswith("<|im_start|>system\nbe brief") for w in shown if w.conv_id == 1)
    loss = [w.text[s.start - 1 : s.start - 1 + s.length] for w in shown if w.conv_id == 1 for s in w.loss]
    assert len(loss) == 45 and max(w.repeated for w in shown) > 1


def test_url_rules_and_trees(spark):
    draw = random.Random(2)
    clean = [(f"https://site{i}.example.net/en/page{i % 9}", 0) for i in range(300)]
    spam = [(f"https://x{draw.randint(10**6, 10**9)}.example.net/a/b/c?id={draw.random()}&q=1&r=2", 1) for _ in range(300)]
    rows = clean + spam
    draw.shuffle(rows)
    frame = spark.createDataFrame([(i, u, b) for i, (u, b) in enumerate(rows)], "page_id long, url string, blocked int")
    model = url_filter.train_url_filter(frame.where("page_id < 400"), frame)
    scored = model.score(frame.where("page_id >= 400")).collect()
    assert sum((r.block_probability >= 0.5) == bool(r.blocked) for r in scored) > 0.95 * len(scored)
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/x?y", "http://example.org/en/12", "http://example.org", "http://x.com/fr/1", "http://notorg/"]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id long, url string, host string"))
    assert [r.rule for r in got.orderBy("page_id").collect()] == [None, None, None, "example.org/es/", "example.org/en/1", None, "com/fr/", None]


def test_url_filter_keeps_columns_named_like_features(spark):
    # Made-up pages; the rules block some and allow others, so the trees are trained.
    names = ["depth", "features", "suffix", "label", "Probability", "prediction", "suffix_share", "_all", "Verdict"]
    urls = ["http://example.org/es/a", "http://a.com/fr/b", "http://a.com/de/b", "http://b.org/c", "http://c.net/d", None]
    pages = spark.createDataFrame([(i, u, *names) for i, u in enumerate(urls * 3)], ["page_id", "url", *names])
    got = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [r.url for r in got] == urls * 3
    assert all(r[n] == n for r in got for n in names[:-1])
    assert [r.verdict for r in got[:4]] == ["block", "allow", "block", "allow"]


def test_license_scan_against_plain_search(spark):
    notice = licenses.licence_texts()["mit"]
    changed = notice.replace("sublicense", "resell").replace("without limitation", "without any limitation")
    texts = ["CC-BY, cc by! general public license", "all rights all rights reserved", None, "", f"intro {changed} outro", notice[:60], "by by by cc"]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in licenses.words_of(text)]
        want = sorted((k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert sorted((s.first, s.label) for s in got[i].spans if s.phrase) == want and got[i].n_words == len(words)
    assert [(s.label, s.first) for s in got[4].spans] == [("mit", 1)] and got[4].spans[0].cover > 0.8
    assert not got[5].spans


def test_every_part_of_every_licence_is_found():
    texts = licenses.licence_texts()
    scan = licenses.NoticeAutomaton(licenses.PHRASES, texts)
    found = lambda words: {label for label, _, _, _, phrase in scan.spans(words) if not phrase}
    for label, text in texts.items():
        words = licenses.words_of(text)
        spans = [s for s in scan.spans(words) if not s[4]]
        assert [(s[0], s[1], s[2]) for s in spans] == [(label, 0, len(words))] and spans[0][3] == 1, label
        for at in range(0, len(words) - 60, 40):
            # The clauses of two-clause BSD stand in the three-clause text as well.
            assert {x.replace("bsd-2", "bsd-3") for x in found(words[at : at + 60])} == {label.replace("bsd-2", "bsd-3")}, (label, at)


def test_licence_spans_survive_repeated_phrases_and_changed_words():
    text = licenses.licence_texts()["bsd-3-clause"]
    scan = licenses.NoticeAutomaton({}, licenses.licence_texts())
    changed = text.replace("source code must", "source text must").replace("binary form must", "binary shape must").replace("endorse", "praise")
    words = licenses.words_of(f"intro {changed} outro")
    [(label, first, end, cover, _)] = scan.spans(words)
    assert (label, first, end) == ("bsd-3-clause", 1, len(words) - 1) and 0.9 < cover < 1
    twice = licenses.words_of(f"{text} {text}")
    assert [(s[0], s[1], s[2]) for s in sorted(scan.spans(twice), key=lambda s: s[1])] == [("bsd-3-clause", 0, len(twice) // 2), ("bsd-3-clause", len(twice) // 2, len(twice))]


def test_severity_on_held_out_texts(spark):
    draw = random.Random(4)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        grade = draw.choice([0, 0, 0, 1, 2])
        rows.append((i, " ".join(draw.choices(plain, k=40) + ["rude"] * (grade > 0) + ["vile"] * (grade > 1)), grade))
    docs = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None)], "doc_id long, text string, grade int")
    model = toxicity.train_severity(docs.where("doc_id < 1000"))
    found = toxicity.grade_severity(docs.where("doc_id >= 1000"), model).collect()
    assert all(abs(r.severity - (r.grade or 0)) < 0.5 for r in found)
    assert toxicity.train_severity(docs.where("false")).expected("rude") == 0


def test_severity_from_labels(spark):
    # Made-up labels: repeated and null ids, unknown and missing marks.
    draw = random.Random(5)
    texts = [(i, " ".join(draw.choices([f"word{n}" for n in range(200)], k=30) + ["vile"] * (i % 4 == 0)), "x") for i in range(800)]
    docs = spark.createDataFrame([*texts, (None, "vile", "x"), (3, texts[3][1], "x"), (900, None, "x")], "doc_id long, text string, grade string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (700, None), (701, 7), (5, 0)], "doc_id long, toxic int")
    chosen = toxicity.labelled_severity(docs, labels, 500)
    assert 490 <= chosen.count() <= 502
    model = toxicity.train_severity(chosen)
    found = toxicity.grade_severity(docs.where("doc_id >= 600"), model).collect()
    assert all((r.severity >= toxicity.REJECTED_FROM) == ("vile" in (r.text or "")) for r in found)


def test_language_model_counts_are_exact(spark, odd_documents):
    docs = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    train = ~language_model.held_out(F.col("doc_id"))
    got = {r.doc_id: r for r in language_model.score_texts(docs, train).collect()}
    texts = {r.doc_id: [*(r.text or "").lower().split(), None] for r in docs.collect()}
    learned = [w for r in docs.where(train).collect() for w in texts[r.doc_id]]
    count, total, kinds = pd.Series([str(w) for w in learned]).value_counts(), len(learned), len(set(learned))
    for i, words in texts.items():
        n = [int(count.get(str(w), 0)) for w in words]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(n), sum(x > 0 for x in n), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((x + 0.5) / (total + 0.5 * (kinds + 1))) for x in n))


def katz(texts: list[list], train: list[list]) -> tuple[list[float], list[float]]:
    """Scores of ``texts`` by a plain bigram model, and what each context's probabilities sum to."""
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<start>", *t], t))
    total, d = sum(words.values()), language_model.good_turing_discounts([sum(n == r for n in pairs.values()) for r in range(1, 7)])
    unseen = min(0.5, max(sum(n == 1 for n in words.values()), 1) / (total + 1))
    share = {w: n / total * (1 - unseen) for w, n in words.items()}
    after = defaultdict(dict)
    for (c, w), n in pairs.items():
        after[c][w] = n
    backoff, chance = {}, {}
    for c, found in after.items():
        count, kept = sum(found.values()), sum(n * d[min(n, 6)] for n in found.values())
        factor = 1 if kept < count * (1 - 1e-9) else count / (count + 1)
        chance |= {(c, w): n * d[min(n, 6)] * factor / count for w, n in found.items()}
        backoff[c] = (1 - factor * kept / count) / (1 - sum(share[w] for w in found))
    sums = [sum(chance.get((c, w), backoff[c] * share[w]) for w in words) + backoff[c] * unseen for c in after]
    scores = [sum(math.log10(chance.get((c, w)) or backoff.get(c, 1) * share.get(w, unseen)) for c, w in zip(["<start>", *t], t)) for t in texts]
    return scores, sums


@pytest.mark.parametrize("hot", [10**6, 50])
def test_every_word_has_its_own_bigrams(spark, odd_documents, monkeypatch, hot):
    monkeypatch.setattr(language_model, "HOT_TIMES", hot)
    monkeypatch.setattr(language_model, "BATCH_CHARS", 3000)
    monkeypatch.setattr(language_model, "PART_BYTES", 50_000)
    rare = spark.createDataFrame([(1000 + i, f"rare{i % 50} follows{i % 50} " * 3 + f"once{i}") for i in range(200)], "doc_id long, text string")
    docs = odd_documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(rare)
    held = language_model.held_out(F.col("doc_id"))
    rows = docs.withColumn("held", held).collect()
    texts = [[*(r.text or "").lower().split(), None] for r in rows]
    want, sums = katz(texts, [t for t, r in zip(texts, rows) if not r.held])
    assert np.allclose(sums, 1)
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, ~held).collect()}
    assert [got[r.doc_id] for r in rows] == pytest.approx(want)


def test_batches_with_equal_sums_stay_apart(spark):
    docs = spark.createDataFrame([(i, f"a b c{i}") for i in (1, 4, 2, 3)], "doc_id long, text string").coalesce(1)
    want, _ = katz(texts := [["a", "b", f"c{i}", None] for i in range(1, 5)], texts)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(True)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [got[i] for i in range(1, 5)] == pytest.approx(want)


def test_linked_sets_like_all_pairs():
    draw = random.Random(3)
    for _ in range(60):
        bases = [set(draw.sample(range(80), draw.randint(0, 30))) for _ in range(4)]
        sets = [draw.choice(bases) ^ set(draw.sample(range(80), draw.randint(0, 3))) for _ in range(draw.randint(0, 40))]
        root = list(range(len(sets)))
        for i, j in itertools.combinations(range(len(sets)), 2):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]) > 0 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
        assert linked_sets([np.array(sorted(x), np.int64) for x in sets], 0.8) == root


def test_vectors_travel_to_few_intervals():
    """Many vectors are cut into larger intervals, not into more of them, or each would be copied ever more often."""
    assert near_vectors.interval_count(100) == 1
    assert near_vectors.interval_count(50_000) == near_vectors.interval_count(500_000) <= 12
    assert -(-10_000_000 // near_vectors.interval_count(10_000_000)) <= near_vectors.LARGEST_INTERVAL
