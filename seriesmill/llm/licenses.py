"""Licence scan: find licence notices in documents with a generalised suffix automaton.

The automaton holds every stretch of words of all notices.  A document's words are streamed
through it once, which gives at each word the longest stretch that ends there and occurs in a
notice.  Long stretches are chained in notice order into spans, and a span that covers many words
of the notice, or most of a short one, is reported.  So any part of a licence is found.  Short phrases must occur whole and are reported at every place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.tables import read_table

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: A notice that names its licence without any of its text.
SHORT_NOTICES = {"cc-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License"}
LEAST_MATCH = 4
LEAST_COVER = 0.6
LEAST_WORDS = 30
MOST_GAP = 10


def licence_texts() -> dict[str, str]:
    """The whole texts of common licences by label, and the short notices."""
    folder = resources.files("seriesmill.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    return dict(sorted(texts.items())) | SHORT_NOTICES


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased: digits, letters a-z and anything beyond ASCII."""
    return WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())


class NoticeAutomaton:
    """Suffix automaton of several word sequences, with the places where each state's stretches end."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        self.notices = [(label, len(words_of(text))) for text, label in phrases.items()]
        self.phrases = len(self.notices)
        self.notices += [(label, len(words_of(text))) for label, text in notices.items()]
        for number, text in enumerate([*phrases, *notices.values()]):
            state = 0
            for place, word in enumerate(words_of(text)):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]
        self.whole = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = [n for n, place in self.ends[state] if n < self.phrases and place + 1 == self.notices[n][1] <= self.length[state]]
            self.whole[state] = sorted({*own, *self.whole[self.link[state]]})

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the stretch of ``state`` followed by ``word``, of exactly that length."""
        old, length = self.next[state][word], self.length[state] + 1
        if self.length[old] == length:
            return old
        copy = self._state(length, self.link[old], dict(self.next[old]))
        self.link[old] = copy
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
        """Stretches that cannot be lengthened, as (last word, length, state), and whole phrases
        as (first word, phrase)."""
        found, phrases = [], []
        state = length = 0
        for i, word in enumerate(words):
            if word not in self.next[state]:
                if length >= LEAST_MATCH:
                    found.append((i - 1, length, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word not in self.next[state]:
                    continue
            state = self.next[state][word]
            length += 1
            for n in self.whole[state]:
                if self.notices[n][1] <= length:
                    phrases.append((i + 1 - self.notices[n][1], n))
        if length >= LEAST_MATCH:
            found.append((len(words) - 1, length, state))
        return found, phrases

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """(label, first word, word after the last, share of the notice covered, whole phrase).

        Stretches follow each other in a chain if they do so in the text, with at most ``MOST_GAP`` words
        between, and in the notice.  Each is linked to the chain that covers most of the notice with it,
        so a phrase that a licence repeats counts once, at the place that fits.  Where chains
        overlap, the one that covers most words stays, then the one that covers more of its notice: a
        three-clause licence is not reported as the two-clause one it contains.
        """
        found, phrases = self.matches(words)
        out = [(self.notices[n][0], at, at + self.notices[n][1], 1.0, True) for at, n in phrases]
        chains = []  # words covered, share of the notice, notice, first word, word after the last
        recent: dict[int, list[tuple[int, int, int, int]]] = {}
        for i, length, state in found:
            at, end, new = i + 1 - length, i + 1, []
            for n, last in self.ends[state]:
                if n < self.phrases:
                    continue
                stop, covered, first = last + 1, length, at
                recent[n] = [c for c in recent.get(n, []) if c[0] + MOST_GAP >= at]
                for end_before, stop_before, covered_before, first_before in recent[n]:
                    total = covered_before + length - max(0, end_before - at, stop_before - (stop - length))
                    if stop_before < stop and (total, first_before) > (covered, first):
                        covered, first = total, first_before
                new.append((n, (end, stop, covered, first)))
                if covered >= min(LEAST_WORDS, LEAST_COVER * self.notices[n][1]):
                    chains.append((covered, covered / self.notices[n][1], n, first, end))
            for n, link in new:
                recent[n].append(link)
        reported = bytearray(len(words))
        for covered, share, n, first, end in sorted(chains, key=lambda c: (-c[0], -c[1], c[2], c[3])):
            if not any(reported[first:end]):
                reported[first:end] = b"\1" * (end - first)
                out.append((self.notices[n][0], first, end, share, False))
        return out


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words`` and ``spans`` (``label``,
    ``first`` and ``end`` in words from 0, ``cover`` from 0 to 1, ``phrase`` for whole phrases).
    ``notices`` are texts by label, common licences by default.

    Null and empty texts have no words and no spans; repeated rows and null ids come back as
    they are.  Other columns are ignored.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(NoticeAutomaton(phrases, licence_texts() if notices is None else notices))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["label", "first", "end", "cover", "phrase"]
        for batch in batches:
            sizes, spans = [], []
            for text in batch["text"]:
                words = words_of(text)
                sizes.append(len(words))
                spans.append([dict(zip(names, s)) for s in automaton.value.spans(words)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "spans": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, spans array<struct<label:string,first:long,end:long,cover:double,phrase:boolean>>"
    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where licence phrases stand, and the labels of all notices found."""
    found = scan_licenses(read_table(spark, root, "documents"))
    whole = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(whole).cast("long").alias("n_base"),
        F.array_min(F.transform(whole, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(whole, lambda s: s["first"])).alias("last_word"),
        labels(whole).alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
        "spans",
    )
