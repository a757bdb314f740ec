"""Small made-up tables with nulls, ties, repeated rows and clashing column names."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented texts: exact and near copies, null, empty and very long ones, a repeated row."""
    draw = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "re", "su") for b in ("bel", "dor", "fin", "gar", "hut", "jam", "kol")]
    texts = ["\n".join(" ".join(draw.choices(words, k=15)) for _ in range(6)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[i % 3]) for i in range(12)]
    rows += [(200 + i, texts[5] + f" end{i}") for i in range(12)]
    rows += [(300, None), (301, ""), (302, " \n\t "), (303, " ".join(draw.choices(words, k=30_000))), (None, "no id"), (7, texts[7])]
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, id string, component long, key int")
