"""Integer clustering against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from seriesmill.llm import centroids


def plain_clusters(rows: list[tuple], clusters: int, rounds: int) -> tuple[dict, list]:
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    places = [whole[i] for i in order[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))
    for _ in range(rounds):
        found = {i: near(v)[1] for i, v in whole.items()}
        for k in set(found.values()):
            members = [whole[i] for i in found if found[i] == k]
            places[k] = [sum(c) // len(members) for c in zip(*members)]
    return {i: near(v) for i, v in whole.items()}, places


def test_clusters_equal_the_plain_version(spark):
    draw = random.Random(4)
    rows = [(i, [float(draw.gauss(i % 5, 0.5)) for _ in range(64)]) for i in range(90)]
    rows += [(200 + i, rows[0][1]) for i in range(20)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] * 64), (904, [float("nan")] * 64), (905, [float("inf")] + [0.0] * 63)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumns({"v": F.lit("x"), "cluster": F.lit("y")})
    got, places = centroids.cluster_vectors(table)
    want, want_places = plain_clusters(rows, 16, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in got.collect()} == want
    assert places == want_places


def test_huge_components_repeats_and_empty_tables(spark):
    rows = [(1, [1e300] * 64), (1, [-1e300] * 64), (None, [0.0] * 64), (None, [0.0] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got, _ = centroids.cluster_vectors(table, clusters=2)
    assert sorted(r.distance for r in got.collect())[0] == 0 and got.count() == 4
    assert centroids.cluster_vectors(table.where("false"))[0].count() == 0


def test_report_of_all_embeddings(spark, sf0001):
    got = centroids.embedding_clusters(spark, sf0001).toPandas()
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    usable = [(r.vec_id, r.embedding) for r in vectors if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    want, places = plain_clusters(usable, 16, 3)
    assert dict(zip(got["vec_id"], zip(got["distance"], got["cluster"]))) == want
    assert set(got["inertia"]) == {sum(d for d, _ in want.values())}
    for row in got.drop_duplicates("cluster").itertuples():
        assert row.cluster_inertia == sum(d for d, k in want.values() if k == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, places[row.cluster])).encode()).hexdigest()
